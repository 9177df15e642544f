WITH seen AS (
    SELECT DISTINCT ip, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS t FROM access_facts
    WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND time NOT LIKE '1970-01-01%'
),
moments AS (
    SELECT t AS s FROM seen WHERE t IS NOT NULL
    UNION
    SELECT date_trunc('day', t) FROM seen WHERE t IS NOT NULL
),
present AS (
    SELECT s, count(DISTINCT ip) AS visitors
    FROM moments LEFT JOIN seen ON t <= s AND t > s - INTERVAL 1800 SECOND GROUP BY s
)
SELECT strftime(s, '%Y%m%d') AS day, max(visitors) AS peak_visitors, arg_max(s, (visitors, -epoch(s))) AS peak_time
FROM present GROUP BY 1
