-- uses: equal_blend
WITH tallies AS (
    SELECT
        title,
        count(*) FILTER (dropout_risk = risk AND predicted_risk = risk) AS hits,
        count(*) FILTER (predicted_risk = risk) AS predicted,
        count(*) FILTER (dropout_risk = risk) AS actual
    FROM (VALUES (0, 'Low Risk'), (1, 'Medium Risk'), (2, 'High Risk')) classes (risk, title)
    LEFT JOIN (equal_blend JOIN prior_outcomes USING (student_id))
        ON risk IN (dropout_risk, predicted_risk)
    GROUP BY title
),
per_class AS (
    SELECT
        title,
        hits / greatest(predicted, 1) AS p,
        hits / greatest(actual, 1) AS r,
        2 * hits / greatest(predicted + actual, 1) AS f,
        actual,
        actual / greatest(sum(actual) OVER (), 1) AS w
    FROM tallies
)
SELECT report_row, precision_score, recall_score, f1_score, support::BIGINT AS support
FROM (
    SELECT title, p, r, f, actual FROM per_class
    UNION ALL SELECT 'accuracy', sum(w * r), sum(w * r), sum(w * r), sum(actual) FROM per_class
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(actual) FROM per_class
    UNION ALL SELECT 'weighted avg', sum(w * p), sum(w * r), sum(w * f), sum(actual) FROM per_class
) lines (report_row, precision_score, recall_score, f1_score, support)
