-- uses: fold_averaged_scores
SELECT
    *,
    CASE
        WHEN p_low >= greatest(p_medium, p_high) - 1e-12 THEN 0
        WHEN p_medium >= p_high - 1e-12 THEN 1
        ELSE 2
    END AS predicted_risk
FROM (
    SELECT
        student_id, count(*) AS model_count,
        avg(p_low) AS p_low, avg(p_medium) AS p_medium, avg(p_high) AS p_high
    FROM fold_averaged_scores
    GROUP BY student_id
)
