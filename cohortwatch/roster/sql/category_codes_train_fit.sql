-- uses: text_cells
WITH cells AS (SELECT * REPLACE (coalesce(txt, 'nan') AS txt) FROM text_cells),
known AS (
    SELECT attribute, list_sort(list(DISTINCT txt)) AS seen
    FROM cells
    WHERE roster = 'train'
    GROUP BY attribute
)
SELECT *
FROM (
    SELECT
        roster, student_id, attribute,
        coalesce(list_position(seen, txt) - 1, len(seen), 0)::INT AS code
    FROM cells LEFT JOIN known USING (attribute)
) PIVOT (first(code) FOR attribute IN (programme, housing, home_district, intake_remark))
