WITH tsv AS (
    SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM formatted_log
),
tsv_fields AS (
    SELECT *, f[1] AS time, f[2] AS url, f[4] AS ip,
           CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS traffic,
           CASE WHEN strpos(f[2], 'http://www.learnsite.test/') > 0
                THEN substr(f[2], strpos(f[2], 'http://www.learnsite.test/') + 26) END AS tail
    FROM tsv
),
tsv_checked AS (
    SELECT *,
           CASE WHEN len(f) < 4 OR length(time) < 10 THEN 'fields'
                WHEN traffic IS NULL THEN 'traffic'
                WHEN tail IS NULL THEN 'prefix' END AS early_reason
    FROM tsv_fields
),
tsv_segs AS (
    SELECT *, string_split(regexp_replace(tail, '/+$', ''), '/') AS segs
    FROM tsv_checked WHERE early_reason IS NULL
),
tsv_typed AS (
    SELECT *,
           CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '' END AS cms_type,
           CASE WHEN len(segs) >= 2
                THEN CASE WHEN regexp_matches(segs[2], '^[+-]?[0-9]+$') THEN TRY_CAST(segs[2] AS BIGINT) END
                ELSE 0 END AS cms_id
    FROM tsv_segs
),
cleaned AS (
    SELECT *, replace(substr(time, 1, 10), '-', '') AS day FROM tsv_typed WHERE cms_id IS NOT NULL
),
reasons AS (
    SELECT early_reason AS reason FROM tsv_checked WHERE early_reason IS NOT NULL
    UNION ALL
    SELECT 'cms_id' FROM tsv_typed WHERE cms_id IS NULL
)
SELECT reason, count(*) AS lines FROM reasons GROUP BY reason
