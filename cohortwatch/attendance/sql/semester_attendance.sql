-- uses: counted_entries
SELECT
    student_id,
    semester,
    count(*) AS row_count,
    count(v) AS value_count,
    avg(v) AS sem_att,
    stddev_samp(v) AS sem_vol
FROM counted_entries
WHERE semester IS NOT NULL
GROUP BY student_id, semester
