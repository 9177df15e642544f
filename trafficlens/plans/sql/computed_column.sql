WITH parsed AS (
    SELECT line FROM people WHERE json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END) = 'OBJECT'
),
persons AS (
    SELECT line ->> 'name' AS name, TRY_CAST(line ->> 'age' AS BIGINT) AS age FROM parsed
)
SELECT name, age, age + 10 AS age2 FROM persons
