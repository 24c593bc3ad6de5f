-- Typed notes: each athlete's newest export, one row per id (last file row wins);
-- title and text trimmed, NULL when empty.
WITH newest AS (
    SELECT athlete_id, max(export_id) AS export_id FROM note_rows GROUP BY athlete_id
),
typed AS (
    SELECT r.athlete_id, r.row_no, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.userid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS userid, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.eid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS eid,
        coalesce(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.belongsys, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) = 1, false) AS is_system, NULLIF(regexp_replace(r.mynote, '^\s+|\s+$', '', 'g'), '') AS mynote, NULLIF(regexp_replace(r.title, '^\s+|\s+$', '', 'g'), '') AS title,
        CAST(try_strptime(substr(replace(regexp_replace(r.mydate, '^\s+|\s+$', '', 'g'), '"', ''), 1, 10), '%Y-%m-%d') AS DATE) AS mydate, CASE WHEN TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) <> 0 AND TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) * 1000000) END AS log_time, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.label, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS label,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(r.type, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS INTEGER) AS type
    FROM note_rows r JOIN newest n ON r.athlete_id = n.athlete_id AND r.export_id = n.export_id
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
    FROM typed WHERE id IS NOT NULL
)
SELECT athlete_id, id, userid, eid, is_system, mynote, title, mydate, log_time, label, type
FROM latest WHERE rn = 1
