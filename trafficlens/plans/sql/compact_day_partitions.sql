SELECT day, count(*) AS rows, CAST(1 AS INTEGER) AS files FROM access_facts GROUP BY day
