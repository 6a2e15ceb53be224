-- uses: numeric_cells, grade_statistics
SELECT
    roster,
    student_id,
    avg(x) AS tab_att_mean,
    min(x) AS tab_att_min,
    coalesce(stddev_samp(x), 0) AS tab_att_std,
    grade_mean * avg(x) AS grade_x_att,
    grade_mean / nullif(avg(x) + 1e-6, 0) AS grade_div_att,
    (1 - avg(x)) + (1 - grade_mean / 100) AS risk_score
FROM numeric_cells JOIN grade_statistics USING (roster, student_id)
WHERE attribute LIKE 'attend%'
GROUP BY roster, student_id, grade_mean
