SELECT
    dropout_risk,
    count(*) AS student_count,
    count(*) / sum(count(*)) OVER () AS class_share,
    sum(count(*)) OVER () / ((max(dropout_risk) OVER () + 1) * count(*)) AS class_weight
FROM students_train
GROUP BY dropout_risk
