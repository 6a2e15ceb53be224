SELECT
    student_id,
    string_agg(body, ' ' ORDER BY note_id) AS notes,
    count(*) AS note_count,
    avg(length(body)) AS mean_note_chars,
    max(length(body)) AS max_note_chars
FROM (SELECT *, coalesce(note_text, '') AS body FROM counsellor_notes)
WHERE student_id IS NOT NULL
GROUP BY student_id
