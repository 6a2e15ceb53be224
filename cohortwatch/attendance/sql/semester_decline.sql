-- uses: semester_attendance
SELECT
    *,
    att_first_sem - att_last_sem AS att_sem_decline,
    coalesce(att_first_sem - att_last_sem > 1e-9, false)::INT AS att_is_declining,
    coalesce(att_first_sem - att_last_sem > 0.15 + 1e-9, false)::INT AS att_decline_severe
FROM (
    SELECT
        student_id,
        count(*) AS att_num_semesters,
        first(sem_att ORDER BY semester) AS att_first_sem,
        last(sem_att ORDER BY semester) AS att_last_sem
    FROM semester_attendance
    GROUP BY student_id
)
