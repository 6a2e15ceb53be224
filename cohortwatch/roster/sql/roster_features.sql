-- uses: both_rosters, grade_statistics, grade_attendance_interactions
WITH coded AS (
    SELECT
        roster,
        student_id,
        (dense_rank() OVER (own ORDER BY coalesce(programme, 'nan')) - 1)::INT AS programme,
        (dense_rank() OVER (own ORDER BY coalesce(housing, 'nan')) - 1)::INT AS housing,
        (dense_rank() OVER (own ORDER BY coalesce(home_district, 'nan')) - 1)::INT AS home_district,
        (dense_rank() OVER (own ORDER BY coalesce(intake_remark, 'nan')) - 1)::INT AS intake_remark,
        age,
        if(isnan(household_income), NULL, household_income) AS household_income,
        open_backlogs,
        list_filter(
            [COLUMNS('^(bursary|entry|grade|lab|exam|attend).*')], lambda x: NOT isnan(x)
        )[1] AS "\0"
    FROM both_rosters
    WINDOW own AS (PARTITION BY roster)
)
SELECT * EXCLUDE (grade_warning_count)
FROM coded
JOIN grade_statistics USING (roster, student_id)
JOIN grade_attendance_interactions USING (roster, student_id)
