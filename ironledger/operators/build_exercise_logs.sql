-- Typed logs with a key and a real date, one row per id (last file row wins); the
-- session link is kept only when the athlete's built sessions hold that id.
WITH newest_sessions AS (
    SELECT athlete_id, max(export_id) AS export_id FROM session_rows GROUP BY athlete_id
),
session_typed AS (
    SELECT s.athlete_id, s.row_no,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.workout_time, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS workout_time_s,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.rest_time, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS rest_time_s,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.total_exercise, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS total_exercise,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.starttime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS s_start,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.endtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS s_end
    FROM session_rows s JOIN newest_sessions n ON s.athlete_id = n.athlete_id AND s.export_id = n.export_id
),
sessions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
        FROM session_typed WHERE id IS NOT NULL
    ) WHERE rn = 1
),
newest_logs AS (
    SELECT athlete_id, max(export_id) AS export_id FROM exercise_log_rows GROUP BY athlete_id
),
typed AS (
    SELECT l.athlete_id, l.row_no, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.userid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS userid, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.eid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS eid,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.belongsession, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS session_ref, CAST(try_strptime(substr(replace(regexp_replace(l.mydate, '^\s+|\s+$', '', 'g'), '"', ''), 1, 10), '%Y-%m-%d') AS DATE) AS workout_date,
        TRY_CAST(TRY_CAST(NULLIF(regexp_replace(l.record, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)) AS est_1rm_reported, coalesce(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.belongsys, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) = 1, false) AS is_system,
        CASE WHEN TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) <> 0 AND TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) * 1000000) END AS log_time, coalesce(regexp_replace(l.logs, '^\s+|\s+$', '', 'g'), '') AS raw_logs
    FROM exercise_log_rows l JOIN newest_logs n ON l.athlete_id = n.athlete_id AND l.export_id = n.export_id
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rk
        FROM typed WHERE id IS NOT NULL AND workout_date IS NOT NULL
    ) WHERE rk = 1
)
SELECT l.athlete_id, l.id, l.userid, l.eid, s.id AS session_id, l.workout_date, l.est_1rm_reported,
    l.is_system, l.log_time, l.raw_logs
FROM latest l LEFT JOIN sessions s ON s.athlete_id = l.athlete_id AND s.id = l.session_ref
