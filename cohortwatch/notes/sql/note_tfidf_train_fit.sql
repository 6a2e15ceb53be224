-- uses: both_rosters, notes_per_student, note_term_counts
WITH fitted AS (
    SELECT term, count(*) AS doc_count
    FROM note_term_counts SEMI JOIN students_train USING (student_id)
    GROUP BY term
    HAVING count(*) >= 2
    ORDER BY sum(term_count) DESC, term
    LIMIT 500
),
labelled_documents AS (
    SELECT count(*) FROM notes_per_student SEMI JOIN students_train USING (student_id)
)
SELECT roster, student_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY student_id)) AS weight
FROM (
    SELECT
        roster, student_id, term,
        (1 + ln(term_count)) * (ln((1 + (FROM labelled_documents)) / (1 + doc_count)) + 1) AS raw
    FROM note_term_counts JOIN fitted USING (term) JOIN both_rosters USING (student_id)
)
