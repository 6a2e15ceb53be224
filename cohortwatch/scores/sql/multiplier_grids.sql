-- uses: equal_blend
-- Macro F1 of every pair of multipliers on all labelled students and on each half of the folds.
WITH students AS (
    SELECT *, unnest(['all', if(first_fold % 2 = 0, 'even', 'odd')]) AS part
    FROM equal_blend
    JOIN prior_outcomes USING (student_id)
    JOIN (SELECT student_id, min(fold) AS first_fold FROM prior_scores GROUP BY 1) USING (student_id)
),
products AS (
    SELECT
        part,
        dropout_risk,
        (90 + 5 * (point // 5))::INT AS medium_percent,
        (90 + 5 * (point % 5))::INT AS high_percent,
        p_low AS p0,
        p_medium * medium_percent / 100 AS p1,
        p_high * high_percent / 100 AS p2,
        CASE WHEN p0 >= greatest(p1, p2) - 1e-12 THEN 0 WHEN p1 >= p2 - 1e-12 THEN 1 ELSE 2 END AS guess
    FROM (SELECT *, unnest(range(25)) AS point FROM students)
),
results AS (
    SELECT
        part, medium_percent, high_percent,
        count(*) AS student_count,
        sum(2 * hit / both_counts) / 3 AS macro_f1
    FROM (
        SELECT
            part, medium_percent, high_percent, (guess = dropout_risk)::INT AS hit,
            count(*) OVER (PARTITION BY part, medium_percent, high_percent, dropout_risk)
            + count(*) OVER (PARTITION BY part, medium_percent, high_percent, guess) AS both_counts
        FROM products
    )
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY part ORDER BY NOT tops, medium_percent, high_percent) = 1 AS is_best
FROM (SELECT *, macro_f1 >= max(macro_f1) OVER (PARTITION BY part) - 1e-12 AS tops FROM results)
