-- uses: counted_entries
SELECT
    student_id,
    CASE
        WHEN count(*) < 6 THEN 0
        WHEN count(v) = count(*) THEN avg(v) - avg(v) FILTER (pos >= n // 4 AND pos < 3 * n // 4)
    END AS att_mid_dip
FROM counted_entries
GROUP BY student_id
