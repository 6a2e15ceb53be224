-- uses: counted_entries
WITH smoothed AS (
    SELECT
        *,
        (lag(v) OVER series + v) / 2 AS rolling_mean,
        count(*) FILTER (NOT low) OVER series AS breaks
    FROM counted_entries
    WINDOW series AS (PARTITION BY student_id ORDER BY pos)
)
SELECT
    student_id,
    pos AS series_position,
    entry_id,
    v AS attendance_pct,
    rolling_mean,
    rolling_mean - lag(rolling_mean) OVER (
        PARTITION BY student_id, rolling_mean IS NULL ORDER BY pos
    ) AS rolling_change,
    count(*) FILTER (low) OVER (PARTITION BY student_id, breaks ORDER BY pos) AS low_run
FROM smoothed
