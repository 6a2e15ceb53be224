-- uses: counted_entries, attendance_low_spells
SELECT
    student_id,
    coalesce(max(spell_length), 0) AS att_max_streak,
    count(spell_no) AS att_streak_count,
    coalesce(max(spell_length) FILTER (is_open), 0) AS att_current_streak
FROM (SELECT DISTINCT student_id FROM counted_entries)
LEFT JOIN attendance_low_spells USING (student_id)
GROUP BY student_id
