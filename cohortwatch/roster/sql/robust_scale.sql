-- uses: filled_cells
WITH scaler AS (
    SELECT
        attribute,
        median(filled) AS centre,
        quantile_cont(filled, 0.75) - quantile_cont(filled, 0.25) AS spread
    FROM filled_cells
    WHERE roster = 'train'
    GROUP BY attribute
)
SELECT *
FROM (
    SELECT roster, student_id, attribute, (filled - centre) / if(spread < 1e-12, 1, spread) AS scaled
    FROM filled_cells JOIN scaler USING (attribute)
) PIVOT (
    first(scaled) FOR attribute IN (
        age, household_income, open_backlogs, bursary_amount,
        entry_score, grade_year1, grade_year2, lab_marks, exam_result,
        attend_lectures, attend_labs, attend_tutorials
    )
)
