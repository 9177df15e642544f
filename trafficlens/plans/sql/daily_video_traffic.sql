SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics
FROM access_facts WHERE day = '20170511' AND cms_type = 'video'
GROUP BY day, cms_id
ORDER BY traffics DESC, cms_id
