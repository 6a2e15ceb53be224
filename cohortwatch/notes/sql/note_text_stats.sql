-- uses: document_words
SELECT
    student_id,
    len(words) AS nlp_word_count,
    length(notes) AS nlp_char_count,
    len(list_filter(string_split_regex(notes, '[.!?]'), lambda s: trim(s) <> '')) AS nlp_sent_count,
    coalesce(list_avg(list_transform(words, lambda w: length(w))), 0) AS nlp_avg_word_len,
    len(list_distinct(words)) AS nlp_unique_words,
    len(list_distinct(words)) / (len(words) + 1e-6) AS nlp_lexical_diversity,
    len(regexp_extract_all(notes, '!')) AS nlp_exclamation,
    len(regexp_extract_all(notes, '\?')) AS nlp_question,
    len(regexp_extract_all(notes, '\p{Lu}')) / (length(notes) + 1e-6) AS nlp_uppercase_ratio
FROM document_words
