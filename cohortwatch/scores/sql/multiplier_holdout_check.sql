-- uses: multiplier_grids
SELECT
    tuned.part AS tuned_on,
    tuned.medium_percent,
    tuned.high_percent,
    tuned.macro_f1 AS tuned_macro_f1,
    other.student_count AS holdout_count,
    other.macro_f1 AS holdout_macro_f1,
    plain.macro_f1 AS untuned_macro_f1
FROM multiplier_grids tuned
JOIN multiplier_grids other USING (medium_percent, high_percent)
JOIN multiplier_grids plain ON plain.part = other.part
WHERE tuned.is_best
    AND tuned.part || other.part IN ('oddeven', 'evenodd')
    AND plain.medium_percent = 100 AND plain.high_percent = 100
