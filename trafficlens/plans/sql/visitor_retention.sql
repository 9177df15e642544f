WITH seen AS (SELECT DISTINCT ip, day FROM access_facts WHERE day <> '19700101'),
firsts AS (SELECT ip, min(day) AS first_day FROM seen GROUP BY ip),
cohorts AS (SELECT first_day, count(*) AS visitors FROM firsts GROUP BY first_day),
returns AS (SELECT first_day, day, count(*) AS returned FROM firsts JOIN seen USING (ip) GROUP BY first_day, day)
SELECT c.first_day, d.day, c.visitors, coalesce(r.returned, 0) AS returned, coalesce(r.returned, 0) / c.visitors AS rate
FROM cohorts c JOIN (SELECT DISTINCT day FROM seen) d ON d.day > c.first_day
LEFT JOIN returns r ON r.first_day = c.first_day AND r.day = d.day
