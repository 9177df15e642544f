WITH t AS (
    SELECT ip, strptime(time, '%Y-%m-%d %H:%M:%S') AS t FROM access_facts
),
g AS (
    SELECT ip, t, lag(t) OVER (PARTITION BY ip ORDER BY t) AS prev FROM t
),
s AS (
    SELECT ip, t, CASE WHEN prev IS NULL OR epoch(t) - epoch(prev) > 1800 THEN 1 ELSE 0 END AS starts FROM g
),
n AS (
    SELECT ip, t, sum(starts) OVER (PARTITION BY ip ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM s
),
sessions AS (
    SELECT ip, seq, min(t) AS session_start, max(t) AS session_end, count(*) AS requests FROM n GROUP BY ip, seq
)
SELECT strftime(session_start, '%Y%m%d') AS day,
       CASE WHEN requests = 1 THEN '1' WHEN requests <= 5 THEN '2-5' WHEN requests <= 20 THEN '6-20' ELSE '21+' END AS size,
       count(*) AS sessions,
       avg((epoch(session_end) - epoch(session_start)) / 60.0) AS mean_minutes
FROM sessions GROUP BY 1, 2
