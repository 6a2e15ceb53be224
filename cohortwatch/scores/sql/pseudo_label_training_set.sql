-- uses: confident_pseudo_labels
SELECT
    *,
    count(*) OVER ()
    / (count(DISTINCT dropout_risk) OVER () * count(*) OVER (PARTITION BY dropout_risk))
        AS class_weight
FROM (
    SELECT student_id, dropout_risk, 'true' AS label_source FROM prior_outcomes
    UNION ALL
    SELECT student_id, pseudo_label, 'pseudo' FROM confident_pseudo_labels
    QUALIFY count(*) OVER () > 100
)
