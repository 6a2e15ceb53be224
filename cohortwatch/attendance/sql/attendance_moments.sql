-- uses: counted_entries
SELECT
    student_id,
    count(v) AS att_count,
    avg(v) AS att_mean,
    stddev_samp(v) AS att_std,
    min(v) AS att_min,
    max(v) AS att_max,
    CASE
        WHEN count(v) <= 2 THEN 0
        WHEN min(v) < max(v) THEN avg(d * d * d) / pow(avg(d * d), 1.5)
    END AS att_skew,
    CASE
        WHEN count(v) <= 2 THEN 0
        WHEN min(v) < max(v) THEN avg(d * d * d * d) / pow(avg(d * d), 2) - 3
    END AS att_kurt
FROM (SELECT student_id, v, v - avg(v) OVER (PARTITION BY student_id) AS d FROM counted_entries)
GROUP BY student_id
