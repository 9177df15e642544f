SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE city IS NULL OR city = 'unknown') AS unknown_rows,
       count(*) FILTER (WHERE city IS NULL OR city = 'unknown') / CAST(count(*) AS DOUBLE) AS rate
FROM access_facts GROUP BY day
