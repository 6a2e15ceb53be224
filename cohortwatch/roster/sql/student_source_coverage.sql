WITH counted AS (
    SELECT
        student_id,
        train.n IS NOT NULL AS in_train,
        test.n IS NOT NULL AS in_test,
        coalesce(entries.n, 0) AS attendance_rows,
        coalesce(notes.n, 0) AS note_rows,
        coalesce(sheet.n, 0) AS template_rows
    FROM (SELECT student_id, 1 AS n FROM students_train) train
    FULL JOIN (SELECT student_id, 1 AS n FROM students_test) test USING (student_id)
    FULL JOIN (SELECT student_id, count(*) AS n FROM attendance_series GROUP BY 1) entries
        USING (student_id)
    FULL JOIN (SELECT student_id, count(*) AS n FROM counsellor_notes GROUP BY 1) notes
        USING (student_id)
    FULL JOIN (SELECT student_id, count(*) AS n FROM submission_template GROUP BY 1) sheet
        USING (student_id)
)
SELECT
    *,
    CASE
        WHEN NOT (in_train OR in_test) THEN 'unknown'
        WHEN attendance_rows > 0 AND note_rows > 0 THEN 'complete'
        WHEN attendance_rows > 0 THEN 'no_notes'
        WHEN note_rows > 0 THEN 'no_attendance'
        ELSE 'roster_only'
    END AS coverage,
    template_rows = in_test::INT AS template_ok
FROM counted
WHERE student_id IS NOT NULL
