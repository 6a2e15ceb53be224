-- uses: notes_per_student, note_term_counts
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
    occurrences AS term_count,
    doc_count,
    ln((1 + (SELECT count(*) FROM notes_per_student)) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, sum(term_count)::BIGINT AS occurrences, count(*) AS doc_count
    FROM note_term_counts
    GROUP BY term
    HAVING count(*) >= 2
    ORDER BY occurrences DESC, term
    LIMIT 500
)
