-- uses: notes_per_student
WITH held AS (
    SELECT term, dropout_risk,
        regexp_matches(lower(notes), '(^|[^\pL\pN_])' || regexp_escape(term) || '($|[^\pL\pN_])') AS is_whole
    FROM notes_per_student
    JOIN cue_terms ON contains(lower(notes), term)
    LEFT JOIN students_train USING (student_id)
)
SELECT term, kind,
    count(is_whole) AS substring_students,
    count(*) FILTER (is_whole) AS whole_word_students,
    count(*) FILTER (NOT is_whole) AS embedded_only_students,
    avg((dropout_risk = 2)::INT) AS substring_high_share,
    avg((dropout_risk = 2)::INT) FILTER (is_whole) AS whole_word_high_share
FROM cue_terms LEFT JOIN held USING (term)
GROUP BY term, kind
