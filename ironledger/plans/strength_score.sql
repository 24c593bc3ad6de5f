-- Daily best working Epley estimate over the nearest dated bodyweight (ties: the
-- earlier date, then the highest id), rounded half up to 3 places with exact
-- integer arithmetic on the 30 x estimate numerator.
WITH newest_names AS (
    SELECT athlete_id, max(export_id) AS export_id FROM exercise_log_rows GROUP BY athlete_id
),
name_rows AS (
    SELECT l.athlete_id, l.row_no, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.eid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS eid,
        coalesce(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT), 0) AS logtime,
        coalesce(regexp_replace(l.ename, '^\s+|\s+$', '', 'g'), '') AS name,
        coalesce(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.belongsys, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) = 1, false) AS is_system
    FROM exercise_log_rows l JOIN newest_names n ON l.athlete_id = n.athlete_id AND l.export_id = n.export_id
),
logged AS (
    SELECT athlete_id, eid, name AS canonical_name, is_system FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, eid ORDER BY logtime DESC, row_no DESC) AS rn
        FROM name_rows WHERE eid IS NOT NULL
    ) WHERE rn = 1
),
newest_custom AS (
    SELECT athlete_id, max(export_id) AS export_id FROM custom_exercise_rows GROUP BY athlete_id
),
custom AS (
    SELECT athlete_id, eid, coalesce(name, 'Exercise ' || CAST(eid AS VARCHAR)) AS canonical_name,
        false AS is_system
    FROM (
        SELECT c.athlete_id, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS eid, c.row_no,
            NULLIF(regexp_replace(c.name, '^\s+|\s+$', '', 'g'), '') AS name,
            row_number() OVER (PARTITION BY c.athlete_id, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) ORDER BY c.row_no) AS rn
        FROM custom_exercise_rows c JOIN newest_custom n ON c.athlete_id = n.athlete_id AND c.export_id = n.export_id
    ) x
    WHERE eid IS NOT NULL AND rn = 1
      AND NOT EXISTS (SELECT 1 FROM logged g WHERE g.athlete_id = x.athlete_id AND g.eid = x.eid)
),
base AS (SELECT * FROM logged UNION ALL SELECT * FROM custom),
rule_hits AS (
    SELECT b.athlete_id, b.eid, r.rule_no, r.muscle_group, r.movement, r.is_compound
    FROM base b JOIN label_rules r
      ON b.canonical_name <> '' AND (
         (r.match_kind = 'exact' AND b.canonical_name = r.pattern)
         OR (r.match_kind = 'pattern' AND regexp_matches(lower(b.canonical_name), r.pattern)))
),
classified AS (
    SELECT b.athlete_id, b.eid,
        coalesce(h.muscle_group, 'Other') AS muscle_group, coalesce(h.movement, 'other') AS movement,
        coalesce(h.is_compound, false) AS is_compound
    FROM base b LEFT JOIN (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, eid ORDER BY rule_no) AS rn
                       FROM rule_hits) WHERE rn = 1
    ) h ON h.athlete_id = b.athlete_id AND h.eid = b.eid
),
hand AS (
    SELECT eid, muscle_group, movement, is_compound FROM (
        SELECT *, row_number() OVER (PARTITION BY eid ORDER BY edited_at DESC) AS rn
        FROM label_overrides WHERE kind = 'hand_edit') WHERE rn = 1
),
forced AS (
    SELECT eid, muscle_group, movement, is_compound FROM (
        SELECT *, row_number() OVER (PARTITION BY eid ORDER BY edited_at DESC) AS rn
        FROM label_overrides WHERE kind = 'forced') WHERE rn = 1
),
chosen AS (
    SELECT c.athlete_id, c.eid,
        CASE WHEN h.eid IS NOT NULL THEN h.muscle_group WHEN s.eid IS NOT NULL THEN s.muscle_group
             ELSE c.muscle_group END AS muscle_group,
        CASE WHEN h.eid IS NOT NULL THEN h.movement WHEN s.eid IS NOT NULL THEN s.movement
             ELSE c.movement END AS movement,
        CASE WHEN h.eid IS NOT NULL THEN h.is_compound WHEN s.eid IS NOT NULL THEN s.is_compound
             ELSE c.is_compound END AS is_compound
    FROM classified c LEFT JOIN hand h ON h.eid = c.eid LEFT JOIN muscle_seed s ON s.eid = c.eid
),
label_map AS (
    SELECT c.athlete_id, c.eid, coalesce(f.muscle_group, c.muscle_group) AS muscle_group,
        coalesce(f.movement, c.movement) AS movement,
        CASE WHEN f.eid IS NOT NULL AND f.is_compound IS NOT NULL THEN f.is_compound ELSE c.is_compound END
            AS is_compound
    FROM chosen c LEFT JOIN forced f ON f.eid = c.eid
),
exercises AS (
    SELECT b.athlete_id, b.eid, b.canonical_name, b.is_system, m.muscle_group, m.movement, m.is_compound
    FROM base b LEFT JOIN label_map m ON m.athlete_id = b.athlete_id AND m.eid = b.eid
),
newest_logs AS (
    SELECT athlete_id, max(export_id) AS export_id FROM exercise_log_rows GROUP BY athlete_id
),
log_typed AS (
    SELECT l.athlete_id, l.row_no,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(l.eid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS eid,
        CAST(try_strptime(substr(replace(regexp_replace(l.mydate, '^\s+|\s+$', '', 'g'), '"', ''), 1, 10), '%Y-%m-%d') AS DATE) AS workout_date,
        coalesce(regexp_replace(l.logs, '^\s+|\s+$', '', 'g'), '') AS raw_logs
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
newest_profile AS (
    SELECT athlete_id, max(export_id) AS export_id FROM profile_rows GROUP BY athlete_id
),
profile_typed AS (
    SELECT p.athlete_id, p.row_no,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(p._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id,
        CAST(try_strptime(substr(replace(regexp_replace(p.mydate, '^\s+|\s+$', '', 'g'), '"', ''), 1, 10), '%Y-%m-%d') AS DATE) AS mydate,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.weight, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS weight_lbs
    FROM profile_rows p JOIN newest_profile n ON p.athlete_id = n.athlete_id AND p.export_id = n.export_id
),
bodyweight AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
        FROM profile_typed WHERE id IS NOT NULL
    ) WHERE rn = 1 AND weight_lbs IS NOT NULL AND mydate IS NOT NULL
),
daily AS (
    SELECT s.athlete_id, l.eid, l.workout_date, any_value(e.canonical_name) AS canonical_name,
        max(s.weight * (s.reps + 30)) AS num
    FROM all_sets s JOIN logs l ON l.athlete_id = s.athlete_id AND l.id = s.log_id
    JOIN exercises e ON e.athlete_id = l.athlete_id AND e.eid = l.eid
    WHERE s.set_type <> 'warm-up'
    GROUP BY 1, 2, 3
    HAVING max(s.weight * (s.reps + 30)) IS NOT NULL
),
nearest AS (
    SELECT d.athlete_id, d.workout_date, b.weight_lbs,
        row_number() OVER (PARTITION BY d.athlete_id, d.workout_date
                           ORDER BY abs(b.mydate - d.workout_date), b.mydate, b.id DESC) AS pick
    FROM (SELECT DISTINCT athlete_id, workout_date FROM daily) d
    JOIN bodyweight b ON b.athlete_id = d.athlete_id
),
scaled AS (
    SELECT d.athlete_id, d.eid, d.canonical_name, d.workout_date, d.num, n.weight_lbs,
        CAST(d.num * 10000 AS HUGEINT) AS a, CAST(n.weight_lbs * 10000 AS HUGEINT) AS b
    FROM daily d JOIN nearest n ON n.athlete_id = d.athlete_id AND n.workout_date = d.workout_date AND n.pick = 1
)
SELECT athlete_id, eid, canonical_name, workout_date, CAST(num AS DOUBLE) / 30.0 AS best_1rm,
    weight_lbs AS bodyweight_lbs,
    CAST(CAST(sign(a) * sign(b) * ((2000 * abs(a) + 30 * abs(b)) // (60 * abs(b))) AS DECIMAL(18,0))
         * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(10,3)) AS strength_score
FROM scaled
