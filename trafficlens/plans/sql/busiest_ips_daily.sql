WITH per_ip AS (
    SELECT day, ip, count(*) AS requests FROM access_facts GROUP BY day, ip
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip) AS INTEGER) AS rank FROM per_ip
)
SELECT day, ip, requests, rank FROM ranked WHERE rank <= 10
