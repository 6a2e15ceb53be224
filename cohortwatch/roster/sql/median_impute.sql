-- uses: filled_cells
SELECT * EXCLUDE (imputed_count), imputed_count
FROM filled_cells PIVOT (
    first(filled) FOR attribute IN (
        age, household_income, open_backlogs, bursary_amount,
        entry_score, grade_year1, grade_year2, lab_marks, exam_result,
        attend_lectures, attend_labs, attend_tutorials
    )
)
