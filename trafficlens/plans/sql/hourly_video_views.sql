SELECT day, TRY_CAST(substr(time, 12, 2) AS INTEGER) AS hour, count(*) AS views,
       CAST(sum(traffic) AS BIGINT) AS traffic
FROM access_facts WHERE cms_type = 'video'
GROUP BY day, hour
