WITH counted AS (
    SELECT ip_start, ip_end, city, count(*) AS n FROM ip_ranges GROUP BY ip_start, ip_end, city
),
valid AS (SELECT ip_start, ip_end, city FROM counted WHERE ip_start <= ip_end)
SELECT 'inverted' AS kind, ip_start, ip_end, city,
       CAST(NULL AS BIGINT) AS other_ip_start, CAST(NULL AS BIGINT) AS other_ip_end, CAST(NULL AS VARCHAR) AS other_city
FROM counted WHERE ip_start > ip_end
UNION ALL
SELECT 'repeated', ip_start, ip_end, city, NULL, NULL, NULL FROM counted WHERE n > 1
UNION ALL
SELECT 'overlap', a.ip_start, a.ip_end, a.city, b.ip_start, b.ip_end, b.city
FROM valid a JOIN valid b
  ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
 AND (a.ip_start, a.ip_end, a.city) < (b.ip_start, b.ip_end, b.city)
