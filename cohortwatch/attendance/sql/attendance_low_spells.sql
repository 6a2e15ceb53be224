-- uses: counted_entries
SELECT
    student_id,
    row_number() OVER (PARTITION BY student_id ORDER BY island) AS spell_no,
    first(semester ORDER BY pos) AS start_semester,
    first(week ORDER BY pos) AS start_week,
    last(semester ORDER BY pos) AS end_semester,
    last(week ORDER BY pos) AS end_week,
    count(*) AS spell_length,
    avg(v) AS spell_mean,
    bool_or(pos = n - 1) AS is_open
FROM (
    SELECT *, pos - row_number() OVER (PARTITION BY student_id ORDER BY pos) AS island
    FROM counted_entries
    WHERE low
)
GROUP BY student_id, island
