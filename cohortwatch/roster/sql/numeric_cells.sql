-- uses: both_rosters
-- One row per student and numeric attribute, with NaN as null.
SELECT roster, student_id, attribute, CASE WHEN NOT isnan(x) THEN x END AS x
FROM (
    SELECT
        roster,
        student_id,
        COLUMNS('^(age|household|open|bursary|entry|grade|lab|exam|attend)')::DOUBLE
    FROM both_rosters
) UNPIVOT INCLUDE NULLS (x FOR attribute IN (COLUMNS(* EXCLUDE (roster, student_id))))
