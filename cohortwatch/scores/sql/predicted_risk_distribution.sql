-- uses: submission_from_scores
SELECT
    dropout_risk,
    ['0-Low', '1-Medium', '2-High'][dropout_risk + 1] AS risk_name,
    count(*) AS student_count,
    count(*) / sum(count(*)) OVER () AS class_share
FROM submission_from_scores
GROUP BY dropout_risk
