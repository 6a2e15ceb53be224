-- uses: attendance_rolling_series
SELECT student_id, CASE WHEN count(*) < 4 THEN 0 ELSE min(rolling_change) END AS att_roll_drop
FROM attendance_rolling_series
GROUP BY student_id
