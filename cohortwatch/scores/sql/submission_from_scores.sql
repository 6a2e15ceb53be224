-- uses: equal_blend, multiplier_grid_search
SELECT
    student_id,
    CASE
        WHEN p0 >= greatest(p1, p2) - 1e-12 THEN 0 WHEN p1 >= p2 - 1e-12 THEN 1 ELSE 2
    END AS dropout_risk
FROM (
    SELECT
        student_id,
        p_low AS p0,
        p_medium * (SELECT medium_percent FROM multiplier_grid_search WHERE is_best) / 100 AS p1,
        p_high * (SELECT high_percent FROM multiplier_grid_search WHERE is_best) / 100 AS p2
    FROM equal_blend ANTI JOIN prior_outcomes USING (student_id)
)
