-- uses: note_term_counts, note_vocabulary
SELECT student_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY student_id)) AS weight
FROM (
    SELECT student_id, term, (1 + ln(c.term_count)) * idf AS raw
    FROM note_term_counts c JOIN note_vocabulary USING (term)
)
