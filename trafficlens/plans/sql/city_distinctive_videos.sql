WITH known AS (
    SELECT city, cms_id FROM access_facts
    WHERE cms_type = 'video' AND city IS NOT NULL AND city <> 'unknown'
),
pairs AS (SELECT city, cms_id, count(*) AS times FROM known GROUP BY city, cms_id),
expected AS (
    SELECT *, sum(times) OVER (PARTITION BY city)::DOUBLE * sum(times) OVER (PARTITION BY cms_id)::DOUBLE
              / sum(times) OVER ()::DOUBLE AS expected
    FROM pairs
)
SELECT city, cms_id, times, expected, (times - expected) / sqrt(expected) AS score
FROM expected WHERE times >= 5 AND (times - expected) / sqrt(expected) > 3
