-- uses: subject_attendance_pivot
SELECT
    student_id,
    count(subject_mean) AS subject_count,
    min(subject_mean) AS att_worst_subject,
    max(subject_mean) AS att_best_subject,
    max(subject_mean) - min(subject_mean) AS att_subject_spread
FROM subject_attendance_pivot
GROUP BY student_id
