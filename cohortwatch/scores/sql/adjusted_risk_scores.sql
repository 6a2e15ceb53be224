-- uses: equal_blend
SELECT
    *,
    CASE
        WHEN p_low >= greatest(p_medium, p_high) - 1e-12 THEN 0
        WHEN p_medium >= p_high - 1e-12 THEN 1
        ELSE 2
    END AS risk_after
FROM (
    SELECT
        student_id,
        p_low / total AS p_low,
        0.95 * p_medium / total AS p_medium,
        1.10 * p_high / total AS p_high,
        predicted_risk AS risk_before
    FROM (SELECT *, p_low + 0.95 * p_medium + 1.10 * p_high AS total FROM equal_blend)
)
