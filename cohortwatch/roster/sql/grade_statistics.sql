-- uses: numeric_cells
WITH grades AS (
    SELECT *, count(x) OVER (PARTITION BY student_id ORDER BY turn) AS pos
    FROM (
        SELECT *, list_position(
            ['entry_score', 'grade_year1', 'grade_year2', 'lab_marks', 'exam_result'], attribute
        ) AS turn
        FROM numeric_cells
    )
    WHERE turn > 0
)
SELECT
    roster,
    student_id,
    avg(x) AS grade_mean,
    coalesce(stddev_samp(x), 0) AS grade_std,
    min(x) AS grade_min,
    max(x) AS grade_max,
    max(x) - min(x) AS grade_range,
    quantile_cont(x, 0.5) AS grade_median,
    CASE WHEN count(x) < 2 THEN 0 ELSE regr_slope(x, pos) END AS grade_trend,
    (grade_trend > 1e-9)::INT AS grade_improving,
    (count(*) FILTER (x < 40))::INT AS grade_failing_count,
    grade_std / nullif(grade_mean + 1e-6, 0) AS grade_cv,
    (count(*) FILTER (x < 50))::INT AS grade_warning_count
FROM grades
GROUP BY roster, student_id
