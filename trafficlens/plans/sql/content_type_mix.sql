SELECT day, cms_type, count(*) AS rows,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY day) AS DOUBLE) AS share
FROM access_facts GROUP BY day, cms_type
