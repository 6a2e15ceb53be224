WITH split AS (
    SELECT
        line_id,
        file_name,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS f
    FROM attendance_upload
    WHERE raw_line NOT IN ('', 'student_id,semester,week,subject,attendance_pct')
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}')
                OR NOT regexp_full_match(f[2], '[0-9]{1,9}')
                OR NOT regexp_full_match(f[3], '[0-9]{1,9}')
                OR f[4] = '' THEN 'bad_key'
            WHEN f[5] IN ('', 'NA', 'NaN') THEN 'ok'
            WHEN regexp_full_match(f[5], '[0-9]+(\.[0-9]+)?')
                AND try_cast(f[5] AS DOUBLE) <= 1 THEN 'ok'
            ELSE 'bad_value'
        END AS status
    FROM split
)
SELECT
    line_id,
    file_name,
    status,
    kept[1]::BIGINT AS student_id,
    kept[2]::INT AS semester,
    kept[3]::INT AS week,
    kept[4] AS subject,
    try_cast(nullif(kept[5], 'NaN') AS DOUBLE) AS attendance_pct
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS kept FROM judged)
