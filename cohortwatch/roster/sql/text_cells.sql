-- uses: both_rosters
-- One row per student and text attribute.
SELECT roster, student_id, attribute, txt
FROM both_rosters
UNPIVOT INCLUDE NULLS (txt FOR attribute IN (programme, housing, home_district, intake_remark))
