-- uses: counted_entries
SELECT *, att_recent - att_early AS att_recent_vs_early
FROM (
    SELECT
        student_id,
        CASE WHEN bool_and(v IS NOT NULL) FILTER (pos < 4)
            THEN avg(v) FILTER (pos < 4) END AS att_early,
        CASE WHEN bool_and(v IS NOT NULL) FILTER (pos >= n - 4)
            THEN avg(v) FILTER (pos >= n - 4) END AS att_recent
    FROM counted_entries
    GROUP BY student_id
)
