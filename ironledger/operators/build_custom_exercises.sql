-- Typed custom exercises: each athlete's newest export, one row per id (last file row wins).
WITH newest AS (
    SELECT athlete_id, max(export_id) AS export_id FROM custom_exercise_rows GROUP BY athlete_id
),
typed AS (
    SELECT c.athlete_id, c.row_no, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS id, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.userid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS userid,
        NULLIF(regexp_replace(c.name, '^\s+|\s+$', '', 'g'), '') AS name, NULLIF(regexp_replace(c.description, '^\s+|\s+$', '', 'g'), '') AS description,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.bodypart, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS bodypart, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.bodypart2, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS bodypart2, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.bodypart3, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS bodypart3, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.equip1, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS equip1, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.equip2, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS equip2, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.recordtype, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS recordtype, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(c.unilateral, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS unilateral
    FROM custom_exercise_rows c JOIN newest n ON c.athlete_id = n.athlete_id AND c.export_id = n.export_id
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
    FROM typed WHERE id IS NOT NULL
)
SELECT athlete_id, id, userid, name, description, bodypart, bodypart2, bodypart3, equip1, equip2, recordtype, unilateral
FROM latest WHERE rn = 1
