-- The blend is treated as one more model, without a name.
WITH means AS (
    SELECT fold, model_name, dropout_risk, avg(p_low) AS p0, avg(p_medium) AS p1, avg(p_high) AS p2
    FROM (SELECT DISTINCT * FROM prior_scores) JOIN prior_outcomes USING (student_id)
    GROUP BY student_id, dropout_risk, fold, ROLLUP (model_name)
),
guesses AS (
    SELECT
        *,
        CASE WHEN p0 >= greatest(p1, p2) - 1e-12 THEN 0 WHEN p1 >= p2 - 1e-12 THEN 1 ELSE 2 END AS guess
    FROM means
),
results AS (
    SELECT fold, model_name, count(*) AS student_count, sum(2 * hit / both_counts) / 3 AS macro_f1
    FROM (
        SELECT
            fold, model_name, (guess = dropout_risk)::INT AS hit,
            count(*) OVER (PARTITION BY fold, model_name, dropout_risk)
            + count(*) OVER (PARTITION BY fold, model_name, guess) AS both_counts
        FROM guesses
    )
    GROUP BY fold, model_name
)
SELECT own.*, blend.macro_f1 AS blend_macro_f1
FROM results own JOIN results blend USING (fold)
WHERE own.model_name IS NOT NULL AND blend.model_name IS NULL
