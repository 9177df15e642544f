SELECT day, cms_id, count(*) AS times, CAST(sum(traffic) AS BIGINT) AS traffics
FROM access_facts WHERE cms_type = 'video'
GROUP BY day, cms_id
