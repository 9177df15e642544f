WITH access_ips AS (SELECT DISTINCT ip FROM access_facts),
ip_octets AS (
    SELECT ip, [TRY_CAST(split_part(ip, '.', 1) AS BIGINT), TRY_CAST(split_part(ip, '.', 2) AS BIGINT),
               TRY_CAST(split_part(ip, '.', 3) AS BIGINT), TRY_CAST(split_part(ip, '.', 4) AS BIGINT)] AS o
    FROM access_ips WHERE regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
),
ip_num AS (
    SELECT ip, o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS n
    FROM ip_octets WHERE o[1] <= 255 AND o[2] <= 255 AND o[3] <= 255 AND o[4] <= 255
),
valid_ranges AS (SELECT DISTINCT ip_start, ip_end, city FROM ip_ranges WHERE ip_start <= ip_end),
ip_city AS (
    SELECT ip_num.ip, first(r.city ORDER BY r.ip_end - r.ip_start, r.city) AS city
    FROM ip_num JOIN valid_ranges r ON ip_num.n BETWEEN r.ip_start AND r.ip_end
    GROUP BY ip_num.ip
)
SELECT a.ip, coalesce(c.city, 'unknown') AS city FROM access_ips a LEFT JOIN ip_city c USING (ip)
