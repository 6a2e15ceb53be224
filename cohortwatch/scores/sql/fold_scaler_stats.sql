WITH cells AS (
    SELECT
        model_name, fold AS own_fold,
        unnest([0, 1, 2]) AS risk_class, unnest([p_low, p_medium, p_high]) AS p
    FROM (SELECT DISTINCT * FROM prior_scores) SEMI JOIN prior_outcomes USING (student_id)
)
SELECT
    fold,
    model_name,
    risk_class,
    count(*) FILTER (own_fold <> fold) AS value_count,
    quantile_cont(p, 0.25) FILTER (own_fold <> fold) AS q25,
    quantile_cont(p, 0.50) FILTER (own_fold <> fold) AS q50,
    quantile_cont(p, 0.75) FILTER (own_fold <> fold) AS q75,
    if(q75 - q25 < 1e-12, 1, q75 - q25) AS divisor
FROM (SELECT *, unnest((SELECT list(DISTINCT own_fold) FROM cells)) AS fold FROM cells)
GROUP BY fold, model_name, risk_class
