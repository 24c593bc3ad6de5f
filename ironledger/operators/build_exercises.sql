-- Logged exercise ids under their latest name, plus custom exercises never logged.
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
)
SELECT athlete_id, eid, canonical_name, is_system FROM base
