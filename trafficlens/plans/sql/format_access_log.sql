WITH raw_tok AS (
    SELECT log_id, source_file, line AS raw_line,
           string_split(regexp_replace(line, ' +$', ''), ' ') AS tok
    FROM access_log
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
formatted AS (
    SELECT log_id, source_file, raw_line, ts,
           strftime(coalesce(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AT TIME ZONE 'Asia/Shanghai',
                    '%Y-%m-%d %H:%M:%S')
           || chr(9) || replace(tok[12], '"', '') || chr(9) || tok[10] || chr(9) || tok[1] AS line
    FROM raw_ts
)
SELECT line FROM formatted
