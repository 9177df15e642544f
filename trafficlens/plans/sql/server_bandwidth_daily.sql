WITH lines AS (SELECT DISTINCT log_id, source_file, line FROM access_log),
raw_tok AS (
    SELECT log_id, source_file, line AS raw_line,
           string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
    FROM lines
),
raw_time AS (
    SELECT *, tok[4] || ' ' || tok[5] AS raw_time FROM raw_tok WHERE len(tok) >= 12
),
raw_ok AS (
    SELECT *,
           CASE WHEN strpos(raw_time, ']') > 0
                 AND length(raw_time) - strpos(reverse(raw_time), ']') + 1 > strpos(raw_time, '[')
                THEN substr(raw_time, strpos(raw_time, '[') + 1,
                            length(raw_time) - strpos(reverse(raw_time), ']') - strpos(raw_time, '['))
           END AS inner_time
    FROM raw_time
),
raw_ts AS (
    SELECT *,
           CASE WHEN regexp_matches(inner_time,
                '^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$', 'i')
                THEN try_strptime(inner_time, '%d/%b/%Y:%H:%M:%S %z') END AS ts
    FROM raw_ok
),
sized AS (
    SELECT split_part(source_file, '/', 1) AS server, ts AT TIME ZONE 'Asia/Shanghai' AS t,
           CASE WHEN regexp_matches(tok[10], '^[0-9]+$') THEN coalesce(TRY_CAST(tok[10] AS BIGINT), 0) ELSE 0 END AS size
    FROM raw_ts WHERE ts IS NOT NULL
),
sums AS (
    SELECT server, strftime(t, '%Y%m%d') AS day, (hour(t) * 60 + minute(t)) // 5 AS slot, sum(size) AS size
    FROM sized GROUP BY ALL
),
grid AS (
    SELECT server, day, g.slot, coalesce(sums.size, 0) AS size
    FROM (SELECT DISTINCT server, day FROM sums) CROSS JOIN (SELECT unnest(range(288)) AS slot) g
    LEFT JOIN sums USING (server, day, slot)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY server, day ORDER BY size) AS place,
           row_number() OVER (PARTITION BY server, day ORDER BY size DESC, slot) AS busiest
    FROM grid
)
SELECT server, day, sum(size)::BIGINT AS bytes, max(size)::BIGINT AS peak_bytes,
       max(printf('%02d:%02d', slot * 5 // 60, slot * 5 % 60)) FILTER (WHERE busiest = 1) AS peak_start,
       (max(size) FILTER (WHERE place = 274))::BIGINT AS p95_bytes
FROM placed GROUP BY server, day
