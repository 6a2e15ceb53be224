-- uses: counted_entries
WITH means AS (
    SELECT student_id, subject, avg(v) AS subject_mean
    FROM counted_entries
    WHERE subject IS NOT NULL
    GROUP BY student_id, subject
),
cells AS (
    SELECT student_id, unnest((SELECT list(DISTINCT subject) FROM means)) AS subject
    FROM (SELECT DISTINCT student_id FROM means)
)
SELECT * FROM cells LEFT JOIN means USING (student_id, subject)
