-- Typed sessions: each athlete's newest export, one row per session id (last file row wins).
WITH newest AS (
    SELECT athlete_id, max(export_id) AS export_id FROM session_rows GROUP BY athlete_id
),
cells AS (
    SELECT s.athlete_id, s.row_no,
        NULLIF(regexp_replace(s._id, '^\s+|\s+$', '', 'g'), '') AS c_id,
        NULLIF(regexp_replace(s.userid, '^\s+|\s+$', '', 'g'), '') AS c_userid,
        NULLIF(regexp_replace(s.day_id, '^\s+|\s+$', '', 'g'), '') AS c_day_id,
        NULLIF(regexp_replace(s.total_time, '^\s+|\s+$', '', 'g'), '') AS c_total_time,
        NULLIF(regexp_replace(s.workout_time, '^\s+|\s+$', '', 'g'), '') AS c_workout_time,
        NULLIF(regexp_replace(s.rest_time, '^\s+|\s+$', '', 'g'), '') AS c_rest_time,
        NULLIF(regexp_replace(s.wasted_time, '^\s+|\s+$', '', 'g'), '') AS c_wasted_time,
        NULLIF(regexp_replace(s.total_exercise, '^\s+|\s+$', '', 'g'), '') AS c_total_exercise,
        NULLIF(regexp_replace(s.total_weight, '^\s+|\s+$', '', 'g'), '') AS c_total_weight,
        NULLIF(regexp_replace(s.recordbreak, '^\s+|\s+$', '', 'g'), '') AS c_recordbreak,
        NULLIF(regexp_replace(s.starttime, '^\s+|\s+$', '', 'g'), '') AS c_starttime,
        NULLIF(regexp_replace(s.endtime, '^\s+|\s+$', '', 'g'), '') AS c_endtime,
        NULLIF(regexp_replace(s.workout_mode, '^\s+|\s+$', '', 'g'), '') AS c_workout_mode,
        NULLIF(regexp_replace(s.calories, '^\s+|\s+$', '', 'g'), '') AS c_calories,
        NULLIF(regexp_replace(s.avg_heart_rate, '^\s+|\s+$', '', 'g'), '') AS c_avg_heart_rate,
        NULLIF(regexp_replace(s.edit_time, '^\s+|\s+$', '', 'g'), '') AS c_edit_time
    FROM session_rows s JOIN newest n ON s.athlete_id = n.athlete_id AND s.export_id = n.export_id
),
ints AS (
    SELECT athlete_id, row_no,
        TRY_CAST(trunc(TRY_CAST(c_id AS DECIMAL(38,10))) AS BIGINT) AS id,
        TRY_CAST(trunc(TRY_CAST(c_userid AS DECIMAL(38,10))) AS BIGINT) AS userid,
        TRY_CAST(trunc(TRY_CAST(c_day_id AS DECIMAL(38,10))) AS BIGINT) AS day_id,
        TRY_CAST(trunc(TRY_CAST(c_total_time AS DECIMAL(38,10))) AS INTEGER) AS total_time_s,
        TRY_CAST(trunc(TRY_CAST(c_workout_time AS DECIMAL(38,10))) AS INTEGER) AS workout_time_s,
        TRY_CAST(trunc(TRY_CAST(c_rest_time AS DECIMAL(38,10))) AS INTEGER) AS rest_time_s,
        TRY_CAST(trunc(TRY_CAST(c_wasted_time AS DECIMAL(38,10))) AS INTEGER) AS wasted_time_s,
        TRY_CAST(trunc(TRY_CAST(c_total_exercise AS DECIMAL(38,10))) AS INTEGER) AS total_exercise,
        TRY_CAST(TRY_CAST(c_total_weight AS DECIMAL(38,18)) AS DECIMAL(12,4)) AS total_weight,
        TRY_CAST(trunc(TRY_CAST(c_recordbreak AS DECIMAL(38,10))) AS INTEGER) AS recordbreak,
        TRY_CAST(trunc(TRY_CAST(c_starttime AS DECIMAL(38,10))) AS BIGINT) AS s_start,
        TRY_CAST(trunc(TRY_CAST(c_endtime AS DECIMAL(38,10))) AS BIGINT) AS s_end,
        TRY_CAST(trunc(TRY_CAST(c_workout_mode AS DECIMAL(38,10))) AS INTEGER) AS workout_mode,
        TRY_CAST(TRY_CAST(c_calories AS DECIMAL(38,18)) AS DECIMAL(12,4)) AS calories,
        TRY_CAST(TRY_CAST(c_avg_heart_rate AS DECIMAL(38,18)) AS DECIMAL(12,4)) AS avg_heart_rate,
        TRY_CAST(trunc(TRY_CAST(c_edit_time AS DECIMAL(38,10))) AS BIGINT) AS s_edit
    FROM cells
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
    FROM ints WHERE id IS NOT NULL
)
SELECT athlete_id, id, userid, day_id, total_time_s, workout_time_s, rest_time_s, wasted_time_s,
    total_exercise, total_weight, recordbreak,
    CASE WHEN s_start <> 0 AND s_start BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(s_start * 1000000) END AS starttime,
    CASE WHEN s_end <> 0 AND s_end BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(s_end * 1000000) END AS endtime,
    workout_mode, calories, avg_heart_rate,
    CASE WHEN s_edit <> 0 AND s_edit BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(s_edit * 1000000) END AS edit_time,
    workout_time_s / 60.0 AS workout_minutes
FROM latest WHERE rn = 1
