-- uses: fold_averaged_scores
-- Each right prediction adds 2 / (students in the class + predictions of it) to the class's F1.
SELECT
    model_name,
    count(*) AS student_count,
    sum(2 * hit / (actual + predicted)) / 3 AS macro_f1,
    avg(hit) AS accuracy
FROM (
    SELECT
        model_name,
        (dropout_risk = predicted_risk)::INT AS hit,
        count(*) OVER (PARTITION BY model_name, dropout_risk) AS actual,
        count(*) OVER (PARTITION BY model_name, predicted_risk) AS predicted
    FROM fold_averaged_scores JOIN prior_outcomes USING (student_id)
)
GROUP BY model_name
