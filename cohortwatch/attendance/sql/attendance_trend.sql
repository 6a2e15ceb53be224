-- uses: counted_entries
SELECT
    student_id,
    count(*) AS row_count,
    CASE WHEN count(*) = 1 THEN 0 WHEN count(v) = count(*) THEN regr_slope(v, pos) END AS att_trend
FROM counted_entries
GROUP BY student_id
