-- First and last workout date of built logs, for every athlete with any landed row.
WITH athletes AS (
    SELECT athlete_id FROM setting_rows UNION SELECT athlete_id FROM session_rows
    UNION SELECT athlete_id FROM exercise_log_rows UNION SELECT athlete_id FROM set_log_rows
    UNION SELECT athlete_id FROM record_rows UNION SELECT athlete_id FROM profile_rows
    UNION SELECT athlete_id FROM note_rows UNION SELECT athlete_id FROM custom_exercise_rows
),
newest AS (
    SELECT athlete_id, max(export_id) AS export_id FROM exercise_log_rows GROUP BY athlete_id
),
typed AS (
    SELECT l.athlete_id, l.row_no,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id,
        CAST(try_strptime(substr(replace(regexp_replace(l.mydate, '^\s+|\s+$', '', 'g'), '"', ''), 1, 10), '%Y-%m-%d') AS DATE) AS workout_date
    FROM exercise_log_rows l JOIN newest n ON l.athlete_id = n.athlete_id AND l.export_id = n.export_id
),
logs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
        FROM typed WHERE id IS NOT NULL AND workout_date IS NOT NULL
    ) WHERE rn = 1
)
SELECT a.athlete_id, min(l.workout_date) AS first_workout, max(l.workout_date) AS last_workout
FROM athletes a LEFT JOIN logs l ON l.athlete_id = a.athlete_id
GROUP BY a.athlete_id
