-- uses: fold_averaged_scores
WITH seen AS (
    SELECT model_name, dropout_risk, predicted_risk, count(*) AS n
    FROM fold_averaged_scores JOIN prior_outcomes USING (student_id)
    GROUP BY ALL
),
cells AS (
    SELECT model_name, (cell // 3)::INT AS dropout_risk, (cell % 3)::INT AS predicted_risk
    FROM (SELECT DISTINCT model_name, unnest(range(9)) AS cell FROM seen)
)
SELECT
    model_name, dropout_risk, predicted_risk,
    coalesce(n, 0) AS student_count,
    coalesce(n / sum(n) OVER (PARTITION BY model_name, dropout_risk), 0) AS share_of_class
FROM cells LEFT JOIN seen USING (model_name, dropout_risk, predicted_risk)
