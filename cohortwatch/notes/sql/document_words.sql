-- uses: notes_per_student
-- Each document with every kind of white space made a plain space, and its words.
SELECT student_id, notes, list_filter(string_split(notes, ' '), lambda w: w <> '') AS words
FROM (
    SELECT student_id, regexp_replace(notes, '[\pZ\t-\r\x{85}]', ' ', 'g') AS notes
    FROM notes_per_student
)
