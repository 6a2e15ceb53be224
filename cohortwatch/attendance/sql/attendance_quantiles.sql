-- uses: counted_entries
SELECT
    student_id,
    quantile_cont(v, 0.10) AS att_q10,
    quantile_cont(v, 0.25) AS att_q25,
    quantile_cont(v, 0.50) AS att_median,
    quantile_cont(v, 0.75) AS att_q75,
    quantile_cont(v, 0.90) AS att_q90
FROM counted_entries
GROUP BY student_id
