SELECT
    *,
    greatest(p_low, p_medium, p_high) AS confidence,
    CASE
        WHEN p_low >= confidence - 1e-12 THEN 0 WHEN p_medium >= confidence - 1e-12 THEN 1 ELSE 2
    END AS predicted_risk
FROM (
    SELECT
        student_id, model_name, count(*) AS fold_count,
        avg(p_low) AS p_low, avg(p_medium) AS p_medium, avg(p_high) AS p_high
    FROM (SELECT DISTINCT * FROM prior_scores)
    GROUP BY student_id, model_name
)
