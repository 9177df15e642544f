WITH v AS (SELECT * FROM access_facts WHERE day = '20170511' AND cms_type = 'video'),
views AS (SELECT cms_id FROM v GROUP BY cms_id),
city AS (
    SELECT city, cms_id, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, cms_id) AS r
    FROM v GROUP BY city, cms_id
)
SELECT 'day_video_access_topn_stat' AS table_name, '20170511' AS day, (SELECT count(*) FROM views) AS rows_written
UNION ALL
SELECT 'day_video_city_access_topn_stat', '20170511', (SELECT count(*) FROM city WHERE r <= 3)
UNION ALL
SELECT 'day_video_traffics_access_topn_stat', '20170511', (SELECT count(*) FROM views)
