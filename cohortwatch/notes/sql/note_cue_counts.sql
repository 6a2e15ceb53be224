-- uses: notes_per_student
SELECT
    student_id,
    count(*) FILTER (kind = 'risk') AS nlp_risk_word_count,
    count(*) FILTER (kind = 'positive') AS nlp_pos_word_count,
    nlp_risk_word_count / (nlp_pos_word_count + 1e-6) AS nlp_risk_pos_ratio,
    nlp_pos_word_count - nlp_risk_word_count AS nlp_net_sentiment
FROM (SELECT student_id, lower(notes) AS lowered FROM notes_per_student)
LEFT JOIN cue_terms ON contains(lowered, term)
GROUP BY student_id
