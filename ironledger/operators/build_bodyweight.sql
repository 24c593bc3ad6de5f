-- Typed body measurements: each athlete's newest export, one row per id (last file
-- row wins); 0 means not measured.
WITH newest AS (
    SELECT athlete_id, max(export_id) AS export_id FROM profile_rows GROUP BY athlete_id
),
typed AS (
    SELECT p.athlete_id, p.row_no, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(p._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id, TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(p.userid, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS userid, CAST(try_strptime(substr(replace(regexp_replace(p.mydate, '^\s+|\s+$', '', 'g'), '"', ''), 1, 10), '%Y-%m-%d') AS DATE) AS mydate,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.weight, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS weight_lbs,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.fatpercent, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS fat_pct,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.chest, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS chest,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.arms, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS arms,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.waist, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS waist,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.calves, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS calves,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.height, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS height,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.hips, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS hips,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.thighs, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS thighs,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.shoulders, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS shoulders,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.neck, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS neck,
        NULLIF(TRY_CAST(TRY_CAST(NULLIF(regexp_replace(p.forearms, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,18)) AS DECIMAL(12,4)), 0) AS forearms,
        CASE WHEN TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(p.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) <> 0 AND TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(p.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(p.logtime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) * 1000000) END AS log_time
    FROM profile_rows p JOIN newest n ON p.athlete_id = n.athlete_id AND p.export_id = n.export_id
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
    FROM typed WHERE id IS NOT NULL
)
SELECT athlete_id, id, userid, mydate, weight_lbs, fat_pct, chest, arms, waist, calves, height, hips, thighs, shoulders, neck, forearms, log_time
FROM latest WHERE rn = 1
