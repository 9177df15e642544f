WITH v AS (
    SELECT cms_id, traffic,
           row_number() OVER (PARTITION BY cms_id ORDER BY traffic) AS r,
           count(*) OVER (PARTITION BY cms_id) AS n
    FROM access_facts WHERE cms_type = 'video' AND traffic IS NOT NULL
)
SELECT cms_id, n AS rows, traffic AS median_traffic FROM v WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
