WITH valid AS (SELECT DISTINCT ip_start, ip_end, city FROM ip_ranges WHERE ip_start <= ip_end),
bounds AS (SELECT ip_start AS p FROM valid UNION SELECT ip_end + 1 FROM valid),
segs AS (SELECT p AS seg_start, lead(p) OVER (ORDER BY p) - 1 AS seg_end FROM bounds),
covered AS (
    SELECT s.seg_start, s.seg_end, first(v.city ORDER BY v.ip_end - v.ip_start, v.city) AS city
    FROM segs s JOIN valid v ON s.seg_start BETWEEN v.ip_start AND v.ip_end
    WHERE s.seg_end IS NOT NULL
    GROUP BY s.seg_start, s.seg_end
),
marked AS (
    SELECT *, CASE WHEN lag(seg_end) OVER (ORDER BY seg_start) = seg_start - 1
                    AND lag(city) OVER (ORDER BY seg_start) = city THEN 0 ELSE 1 END AS new_block
    FROM covered
),
blocks AS (SELECT *, sum(new_block) OVER (ORDER BY seg_start) AS block FROM marked)
SELECT min(seg_start) AS ip_start, max(seg_end) AS ip_end, min(city) AS city FROM blocks GROUP BY block
