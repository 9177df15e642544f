WITH per_city AS (
    SELECT day, city, CAST(sum(traffic) AS BIGINT) AS traffic FROM access_facts GROUP BY day, city
)
SELECT day, city, traffic,
       CASE WHEN sum(traffic) OVER (PARTITION BY day) <> 0
            THEN traffic / CAST(sum(traffic) OVER (PARTITION BY day) AS DOUBLE) END AS share
FROM per_city
