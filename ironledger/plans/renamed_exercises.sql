-- Exercise ids seen under more than one trimmed name (blank counts as the name ''),
-- in each athlete's newest export of logs, for every athlete with any landed row.
WITH athletes AS (
    SELECT athlete_id FROM setting_rows UNION SELECT athlete_id FROM session_rows
    UNION SELECT athlete_id FROM exercise_log_rows UNION SELECT athlete_id FROM set_log_rows
    UNION SELECT athlete_id FROM record_rows UNION SELECT athlete_id FROM profile_rows
    UNION SELECT athlete_id FROM note_rows UNION SELECT athlete_id FROM custom_exercise_rows
),
newest AS (
    SELECT athlete_id, max(export_id) AS export_id FROM exercise_log_rows GROUP BY athlete_id
),
names AS (
    SELECT DISTINCT l.athlete_id,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.eid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS eid,
        coalesce(regexp_replace(l.ename, '^\s+|\s+$', '', 'g'), '') AS name
    FROM exercise_log_rows l JOIN newest n ON l.athlete_id = n.athlete_id AND l.export_id = n.export_id
),
renamed AS (
    SELECT athlete_id, count(*) AS renamed_ids FROM (
        SELECT athlete_id, eid FROM names WHERE eid IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
    ) GROUP BY 1
)
SELECT a.athlete_id, CAST(coalesce(r.renamed_ids, 0) AS BIGINT) AS renamed_ids
FROM athletes a LEFT JOIN renamed r ON r.athlete_id = a.athlete_id
