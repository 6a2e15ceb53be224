-- uses: counted_entries, attendance_features
WITH kinds AS (
    SELECT
        student_id,
        CASE
            WHEN min(recorded_at) >= TIMESTAMPTZ '2025-08-01 00:00:00+00' THEN 'inserted'
            WHEN max(recorded_at) >= TIMESTAMPTZ '2025-08-01 00:00:00+00' THEN 'updated'
            ELSE 'kept'
        END AS change_kind
    FROM counted_entries
    GROUP BY student_id
)
SELECT * EXCLUDE (att_subj) FROM kinds JOIN attendance_features USING (student_id)
