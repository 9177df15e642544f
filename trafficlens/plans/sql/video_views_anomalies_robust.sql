WITH daily AS (
    SELECT day, cms_id, count(*) AS views FROM access_facts WHERE cms_type = 'video' GROUP BY day, cms_id
),
days AS (SELECT DISTINCT day FROM daily),
videos AS (SELECT DISTINCT cms_id FROM daily),
grid AS (
    SELECT v.cms_id, d.day, coalesce(x.views, 0) AS views
    FROM videos v CROSS JOIN days d LEFT JOIN daily x ON x.cms_id = v.cms_id AND x.day = d.day
),
med AS (SELECT cms_id, quantile_disc(views, 0.5) AS median_views FROM grid GROUP BY cms_id),
mad AS (
    SELECT g.cms_id, quantile_disc(abs(g.views - m.median_views), 0.5) AS mad_views
    FROM grid g JOIN med m USING (cms_id) GROUP BY g.cms_id
)
SELECT g.cms_id, g.day, g.views, m.median_views, d.mad_views
FROM grid g JOIN med m USING (cms_id) JOIN mad d USING (cms_id)
WHERE d.mad_views > 0 AND abs(g.views - m.median_views) > 3 * d.mad_views
