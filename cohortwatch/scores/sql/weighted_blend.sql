-- uses: fold_averaged_scores
WITH per_class AS (
    SELECT
        student_id,
        risk,
        0.7 * (
            0.4 * avg(p)
            + 0.35 * coalesce(max(p) FILTER (model_name = 'boost_a'), avg(p))
            + 0.25 * coalesce(max(p) FILTER (model_name = 'forest'), avg(p))
        ) + 0.3 * coalesce(max(p) FILTER (model_name = 'boost_b'), avg(p)) AS mixed
    FROM fold_averaged_scores UNPIVOT (p FOR risk IN (p_low, p_medium, p_high))
    GROUP BY student_id, risk
)
SELECT
    *,
    CASE
        WHEN p_low >= greatest(p_medium, p_high) - 1e-12 THEN 0
        WHEN p_medium >= p_high - 1e-12 THEN 1
        ELSE 2
    END AS predicted_risk
FROM per_class PIVOT (first(mixed) FOR risk IN (p_low, p_medium, p_high))
