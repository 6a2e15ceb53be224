-- uses: semester_attendance
SELECT
    student_id,
    avg(sem_vol) AS att_vol_mean,
    max(sem_vol) AS att_vol_max,
    stddev_samp(sem_vol) AS att_vol_std
FROM semester_attendance
GROUP BY student_id
