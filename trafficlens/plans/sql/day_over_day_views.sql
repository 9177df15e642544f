WITH daily AS (
    SELECT day, cms_id, count(*) AS views FROM access_facts WHERE cms_type = 'video' GROUP BY day, cms_id
)
SELECT d.day, d.cms_id, d.views, coalesce(p.views, 0) AS prev_views, d.views - coalesce(p.views, 0) AS change
FROM daily d LEFT JOIN daily p
  ON p.cms_id = d.cms_id
 AND p.day = strftime(try_strptime(d.day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
