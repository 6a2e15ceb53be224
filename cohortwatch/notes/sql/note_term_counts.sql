-- uses: notes_per_student
WITH tokens AS (
    SELECT student_id, unnest(found) AS token, unnest(range(len(found))) AS place
    FROM (
        SELECT student_id, regexp_extract_all(lower(notes), '[\pL\pN_]{2,}') AS found
        FROM notes_per_student
    )
),
phrases AS (
    SELECT
        student_id,
        [
            token,
            token || ' ' || lead(token) OVER doc,
            token || ' ' || lead(token) OVER doc || ' ' || lead(token, 2) OVER doc
        ] AS terms
    FROM tokens
    WHERE token NOT IN (SELECT word FROM stop_words)
    WINDOW doc AS (PARTITION BY student_id ORDER BY place)
)
SELECT student_id, term, token_count, count(*) AS term_count
FROM (SELECT student_id, unnest(terms) AS term, unnest([1, 2, 3]) AS token_count FROM phrases)
WHERE term IS NOT NULL
GROUP BY student_id, term, token_count
