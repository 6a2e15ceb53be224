-- uses: both_rosters, numeric_cells, text_cells
WITH cells AS (
    SELECT
        roster,
        attribute,
        CASE
            WHEN regexp_matches(attribute, 'grade|gpa|score|mark|result') THEN 'grade'
            WHEN contains(attribute, 'attend') THEN 'attendance'
            ELSE 'numeric'
        END AS column_role,
        x,
        (x + 0)::VARCHAR AS txt
    FROM numeric_cells
    UNION ALL SELECT roster, attribute, 'category', NULL, txt FROM text_cells
    UNION ALL SELECT roster, 'student_id', 'id', NULL, student_id::VARCHAR FROM both_rosters
    UNION ALL
    SELECT 'train', 'dropout_risk', 'label', dropout_risk, dropout_risk::VARCHAR FROM students_train
)
SELECT
    roster,
    attribute AS column_name,
    column_role,
    count(*) AS row_count,
    count(*) - count(txt) AS missing_count,
    count(DISTINCT txt) AS distinct_count,
    min(x) AS min_value,
    max(x) AS max_value
FROM cells
GROUP BY roster, attribute, column_role
