-- uses: equal_blend
SELECT student_id, predicted_risk AS pseudo_label, greatest(p_low, p_medium, p_high) AS confidence
FROM equal_blend ANTI JOIN prior_outcomes USING (student_id)
WHERE greatest(p_low, p_medium, p_high) >= 0.85 - 1e-12
