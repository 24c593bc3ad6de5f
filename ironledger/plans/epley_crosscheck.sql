-- Per log, the best Epley estimate over all its sets (warm-ups included) against the
-- app's reported value: a match is within 1.0, compared exactly as 30 x estimate.
WITH athletes AS (
    SELECT athlete_id FROM setting_rows UNION SELECT athlete_id FROM session_rows
    UNION SELECT athlete_id FROM exercise_log_rows UNION SELECT athlete_id FROM set_log_rows
    UNION SELECT athlete_id FROM record_rows UNION SELECT athlete_id FROM profile_rows
    UNION SELECT athlete_id FROM note_rows UNION SELECT athlete_id FROM custom_exercise_rows
),
newest_logs AS (
    SELECT athlete_id, max(export_id) AS export_id FROM exercise_log_rows GROUP BY athlete_id
),
log_typed AS (
    SELECT l.athlete_id, l.row_no,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.eid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS eid,
        CAST(try_strptime(substr(replace(regexp_replace(l.mydate, '^\s+|\s+$', '', 'g'), '"', ''), 1, 10), '%Y-%m-%d') AS DATE) AS workout_date,
        coalesce(regexp_replace(l.logs, '^\s+|\s+$', '', 'g'), '') AS raw_logs,
        TRY_CAST(TRY_CAST(NULLIF(regexp_replace(l.record, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)) AS reported
    FROM exercise_log_rows l JOIN newest_logs n ON l.athlete_id = n.athlete_id AND l.export_id = n.export_id
),
logs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
        FROM log_typed WHERE id IS NOT NULL AND workout_date IS NOT NULL
    ) WHERE rn = 1
),
newest_sets AS (
    SELECT athlete_id, max(export_id) AS export_id FROM set_log_rows GROUP BY athlete_id
),
set_rows AS (
    SELECT DISTINCT s.athlete_id, s.export_id, s.row_no,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.exercise_log_id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS log_id,
        TRY_CAST(TRY_CAST(NULLIF(regexp_replace(s.weight_lbs, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)) AS weight,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.reps, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS reps,
        lower(regexp_replace(coalesce(s.set_type, ''), '^\s+|\s+$', '', 'g')) AS st
    FROM set_log_rows s JOIN newest_sets n ON s.athlete_id = n.athlete_id AND s.export_id = n.export_id
),
clean AS (
    SELECT r.athlete_id, r.log_id, r.weight, r.reps,
        CASE WHEN r.st IN ('warmup', 'warm up', 'warm-up') THEN 'warm-up'
             WHEN r.st IN ('failure', 'drop') THEN r.st ELSE 'default' END AS set_type
    FROM set_rows r JOIN logs l ON l.athlete_id = r.athlete_id AND l.id = r.log_id
),
with_rows AS (SELECT DISTINCT athlete_id, log_id FROM clean),
pieces AS (
    SELECT athlete_id, id AS log_id,
        regexp_split_to_array(regexp_replace(piece, '^\s+|\s+$', '', 'g'), '[xX]') AS parts
    FROM (
        SELECT l.athlete_id, l.id, unnest(string_split(l.raw_logs, ',')) AS piece
        FROM logs l ANTI JOIN with_rows w ON w.athlete_id = l.athlete_id AND w.log_id = l.id
    )
),
parsed AS (
    SELECT athlete_id, log_id,
        TRY_CAST(TRY_CAST(NULLIF(regexp_replace(parts[1], '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)) AS weight,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(parts[2], '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS reps
    FROM pieces WHERE len(parts) = 2
),
all_sets AS (
    SELECT athlete_id, log_id, weight, reps, set_type FROM clean
    UNION ALL
    SELECT athlete_id, log_id, weight, reps, 'default' FROM parsed WHERE weight IS NOT NULL AND reps IS NOT NULL
),
best AS (
    SELECT athlete_id, log_id, max(weight * (reps + 30)) AS num FROM all_sets GROUP BY 1, 2
),
checked AS (
    SELECT b.athlete_id, count(*) AS checked,
        count(*) FILTER (WHERE abs(b.num - l.reported * 30) <= 30) AS matched
    FROM best b JOIN logs l ON l.athlete_id = b.athlete_id AND l.id = b.log_id
    WHERE l.reported IS NOT NULL
    GROUP BY 1
)
SELECT a.athlete_id, CAST(coalesce(c.checked, 0) AS BIGINT) AS checked,
    CAST(coalesce(c.matched, 0) AS BIGINT) AS matched,
    CASE WHEN coalesce(c.checked, 0) > 0 THEN c.matched / c.checked END AS match_rate
FROM athletes a LEFT JOIN checked c ON c.athlete_id = a.athlete_id
