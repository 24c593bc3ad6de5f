-- Runs of consecutive training weeks (Mondays of UTC session starts), numbered by
-- first week: a new run starts wherever the previous training week is not 7 days back.
WITH newest AS (
    SELECT athlete_id, max(export_id) AS export_id FROM session_rows GROUP BY athlete_id
),
typed AS (
    SELECT s.athlete_id, s.row_no,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s._id, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS id,
        TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_replace(s.starttime, '^\s+|\s+$', '', 'g'), '') AS DECIMAL(38,10))) AS BIGINT) AS s_start
    FROM session_rows s JOIN newest n ON s.athlete_id = n.athlete_id AND s.export_id = n.export_id
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, id ORDER BY row_no DESC) AS rn
    FROM typed WHERE id IS NOT NULL
),
weeks AS (
    SELECT athlete_id, CAST(date_trunc('week', CAST(make_timestamp(s_start * 1000000) AS DATE)) AS DATE) AS week,
        count(*) AS sessions
    FROM latest
    WHERE rn = 1 AND s_start <> 0 AND s_start BETWEEN -62135596800 AND 253402300799
    GROUP BY 1, 2
),
marked AS (
    SELECT *, CASE WHEN lag(week) OVER (PARTITION BY athlete_id ORDER BY week) = week - INTERVAL 7 DAY
                   THEN 0 ELSE 1 END AS starts
    FROM weeks
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY athlete_id ORDER BY week ROWS UNBOUNDED PRECEDING) AS run_no
    FROM marked
)
SELECT athlete_id, CAST(run_no AS INTEGER) AS run_no, min(week) AS first_week, max(week) AS last_week,
    CAST(count(*) AS INTEGER) AS weeks, CAST(sum(sessions) AS BIGINT) AS sessions
FROM numbered
GROUP BY athlete_id, run_no
