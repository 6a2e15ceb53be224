-- uses: numeric_cells
SELECT
    roster,
    student_id,
    attribute,
    coalesce(x, median(x) FILTER (roster = 'train') OVER (PARTITION BY attribute), 0) AS filled,
    (count(*) FILTER (x IS NULL) OVER (PARTITION BY student_id))::INT AS imputed_count
FROM numeric_cells
