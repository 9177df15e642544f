SELECT day, cms_id, count(*) AS views, count(DISTINCT ip) AS visitors
FROM access_facts WHERE cms_type = 'video'
GROUP BY day, cms_id
