WITH daily AS (
    SELECT day, cms_id, count(*) AS views FROM access_facts WHERE cms_type = 'video' GROUP BY day, cms_id
)
SELECT d.day, d.cms_id, d.views, CAST(sum(w.views) AS BIGINT) AS views_7d
FROM daily d JOIN daily w
  ON w.cms_id = d.cms_id
 AND try_strptime(w.day, '%Y%m%d') BETWEEN try_strptime(d.day, '%Y%m%d') - INTERVAL 6 DAY
                                       AND try_strptime(d.day, '%Y%m%d')
GROUP BY d.day, d.cms_id, d.views
