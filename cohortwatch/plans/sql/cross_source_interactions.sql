-- uses: grade_statistics, attendance_moments, semester_decline, note_sentiment, note_cue_counts
SELECT
    roster,
    student_id,
    grade_mean * sent_compound AS grade_x_sentiment,
    att_mean * nlp_risk_word_count AS att_x_risk_words,
    coalesce(att_is_declining = 1 AND grade_trend < -1e-9, false)::INT AS combined_decline
FROM grade_statistics
LEFT JOIN attendance_moments USING (student_id)
LEFT JOIN semester_decline USING (student_id)
LEFT JOIN note_sentiment USING (student_id)
LEFT JOIN note_cue_counts USING (student_id)
