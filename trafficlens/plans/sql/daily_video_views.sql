SELECT day, cms_id, count(*) AS times
FROM access_facts WHERE day = '20170511' AND cms_type = 'video'
GROUP BY day, cms_id
ORDER BY times DESC, cms_id
