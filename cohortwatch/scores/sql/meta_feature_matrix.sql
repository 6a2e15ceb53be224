-- uses: fold_averaged_scores, equal_blend
WITH slots AS (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM prior_scores)) AS model_name
    FROM equal_blend LEFT JOIN prior_outcomes USING (student_id)
),
cells AS (
    SELECT
        student_id, dropout_risk, model_name,
        coalesce(own.predicted_risk, slots.predicted_risk) AS guess,
        unnest([0, 1, 2]) AS risk,
        unnest([
            coalesce(own.p_low, slots.p_low),
            coalesce(own.p_medium, slots.p_medium),
            coalesce(own.p_high, slots.p_high)
        ]) AS p
    FROM slots LEFT JOIN fold_averaged_scores own USING (student_id, model_name)
),
scaler AS (
    SELECT
        model_name, risk, median(p) AS centre,
        quantile_cont(p, 0.75) - quantile_cont(p, 0.25) AS spread
    FROM cells
    WHERE dropout_risk IS NOT NULL
    GROUP BY model_name, risk
)
SELECT
    student_id,
    dropout_risk,
    list(p ORDER BY model_name, risk) AS features,
    list((p - centre) / if(spread < 1e-12, 1, spread) ORDER BY model_name, risk)
        FILTER (centre IS NOT NULL) AS scaled_features,
    list(guess ORDER BY model_name) FILTER (risk = 0) AS hard_predictions
FROM cells LEFT JOIN scaler USING (model_name, risk)
GROUP BY student_id, dropout_risk
