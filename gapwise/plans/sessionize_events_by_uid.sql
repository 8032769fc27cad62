-- Sessions of the events table per uid, walking each uid's events one by one
-- (recursive CTE), as an independent statement of the session rule.
WITH RECURSIVE ev AS (
    SELECT event_id,
           'u' || CAST(user_id AS VARCHAR) AS uid,
           epoch_us(CAST(ts AS TIMESTAMP)) // 1000 AS ts,
           CASE event_type WHEN 'signup' THEN 'CIN' WHEN 'purchase' THEN 'COUT' WHEN 'click' THEN 'CLICK'
                           WHEN 'view' THEN 'VISIT' WHEN 'error' THEN 'ERROR' ELSE event_type END AS log_name
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts, event_id, log_name) AS rn FROM ev
), walk AS (
    SELECT uid, rn, event_id, ts, log_name,
           uid || '_' || CAST(ts AS VARCHAR) AS session_id, ts AS session_start_ts, CAST(1 AS BIGINT) AS seq_in_session,
           log_name = 'CIN' AS latched,
           ts + CASE WHEN log_name = 'CIN' THEN 10800000 ELSE 1800000 END AS session_expire_at
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.uid, o.rn, o.event_id, o.ts, o.log_name,
           CASE WHEN o.ts > w.session_expire_at THEN o.uid || '_' || CAST(o.ts AS VARCHAR) ELSE w.session_id END,
           CASE WHEN o.ts > w.session_expire_at THEN o.ts ELSE w.session_start_ts END,
           CASE WHEN o.ts > w.session_expire_at THEN 1 ELSE w.seq_in_session + 1 END,
           o.log_name = 'CIN' OR (o.ts <= w.session_expire_at AND w.latched),
           o.ts + CASE WHEN o.log_name = 'CIN' THEN 10800000
                       WHEN o.log_name = 'COUT' THEN 1800000
                       WHEN o.ts <= w.session_expire_at AND w.latched THEN 10800000
                       ELSE 1800000 END
    FROM walk w JOIN ordered o ON o.uid = w.uid AND o.rn = w.rn + 1
)
SELECT event_id, uid, ts, log_name, session_id, session_start_ts, session_expire_at, seq_in_session FROM walk
