-- uses: counted_entries
SELECT
    student_id,
    count(*) FILTER (v < 0.75) / count(*) AS att_pct_below_75,
    count(*) FILTER (v < 0.60) / count(*) AS att_pct_below_60,
    count(*) FILTER (v < 0.50) / count(*) AS att_pct_below_50,
    count(*) FILTER (v < 0.40) / count(*) AS att_pct_below_40,
    count(*) FILTER (v >= 1.0) / count(*) AS att_pct_perfect,
    count(*) FILTER (v >= 0.90) / count(*) AS att_pct_above_90
FROM counted_entries
GROUP BY student_id
