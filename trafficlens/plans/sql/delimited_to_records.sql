WITH parts AS (
    SELECT line, string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM students
),
records AS (
    SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, f[3] AS phone, f[4] AS email
    FROM parts
    WHERE len(f) >= 4 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
)
SELECT id, name, phone, email FROM records
