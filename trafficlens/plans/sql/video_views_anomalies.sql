WITH daily AS (
    SELECT day, cms_id, count(*) AS views FROM access_facts WHERE cms_type = 'video' GROUP BY day, cms_id
),
days AS (SELECT DISTINCT day FROM daily),
videos AS (SELECT DISTINCT cms_id FROM daily),
grid AS (
    SELECT v.cms_id, d.day, coalesce(x.views, 0) AS views
    FROM videos v CROSS JOIN days d LEFT JOIN daily x ON x.cms_id = v.cms_id AND x.day = d.day
),
stats AS (
    SELECT cms_id, avg(views) AS mean_views, stddev_pop(views) AS std_views FROM grid GROUP BY cms_id
)
SELECT g.cms_id, g.day, g.views, s.mean_views, s.std_views
FROM grid g JOIN stats s USING (cms_id)
WHERE s.std_views > 0 AND abs(g.views - s.mean_views) > 3 * s.std_views
