WITH hits AS (
    SELECT cms_id, day, count(*) AS y FROM access_facts
    WHERE cms_type = 'video' AND day <> '19700101' GROUP BY cms_id, day
),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS i FROM (SELECT DISTINCT day FROM hits)),
grid AS (
    SELECT v.cms_id, days.i, coalesce(hits.y, 0)::DOUBLE AS y
    FROM (SELECT DISTINCT cms_id FROM hits) v CROSS JOIN days
    LEFT JOIN hits ON hits.cms_id = v.cms_id AND hits.day = days.day
),
forecasts AS (
    SELECT now.cms_id, now.i, any_value(now.y) AS y,
           max(past.y) FILTER (WHERE past.i = now.i - 1) AS last_value,
           avg(past.y) FILTER (WHERE past.i >= now.i - 7) AS mean_7,
           CASE WHEN now.i = 2 THEN max(past.y)
                ELSE greatest(0, regr_intercept(past.y, past.i) + regr_slope(past.y, past.i) * now.i) END AS line
    FROM grid now JOIN grid past ON past.cms_id = now.cms_id AND past.i < now.i
    GROUP BY now.cms_id, now.i
),
errors AS (
    SELECT 'last_value' AS rule, count(*) AS forecasts, avg(abs(last_value - y)) AS mean_abs_error FROM forecasts
    UNION ALL SELECT 'mean_7', count(*), avg(abs(mean_7 - y)) FROM forecasts
    UNION ALL SELECT 'line', count(*), avg(abs(line - y)) FROM forecasts
)
SELECT rule, forecasts, mean_abs_error, row_number() OVER (ORDER BY mean_abs_error, rule) AS rank FROM errors
