-- uses: counted_entries, semester_attendance, attendance_rolling_series
SELECT
    s.student_id,
    s.semester,
    count(v) AS att_count,
    avg(v) AS att_mean,
    quantile_cont(v, 0.5) AS att_median,
    stddev_samp(v) AS att_std,
    count(*) FILTER (low) / count(*) AS att_pct_below_75,
    max(low_run) AS att_max_streak,
    CASE WHEN count(*) = 1 THEN 0 WHEN count(v) = count(*) THEN regr_slope(v, pos) END AS att_trend
FROM semester_attendance s
JOIN counted_entries e ON e.student_id = s.student_id AND e.semester <= s.semester
JOIN attendance_rolling_series r ON r.student_id = e.student_id AND r.series_position = e.pos
GROUP BY s.student_id, s.semester
