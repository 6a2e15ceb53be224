-- The entries that name a student, with their value and their place in the student's series.
SELECT
    student_id, semester, week, subject, entry_id, recorded_at,
    CASE WHEN NOT isnan(attendance_pct) THEN attendance_pct END AS v,
    coalesce(attendance_pct < 0.75, false) AS low,
    row_number() OVER (
        PARTITION BY student_id ORDER BY semester NULLS LAST, week NULLS LAST, entry_id
    ) - 1 AS pos,
    count(*) OVER (PARTITION BY student_id) AS n
FROM attendance_series
WHERE student_id IS NOT NULL
