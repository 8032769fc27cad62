-- Sessions of the events table per shared address, walking each address's events one by one
-- (recursive CTE); the session is named after its opening row's device.
WITH RECURSIVE ev AS (
    SELECT event_id, user_id,
           '10.0.' || CAST((user_id // 5) // 256 AS VARCHAR) || '.' || CAST((user_id // 5) % 256 AS VARCHAR) AS ip,
           CASE WHEN event_id % 50 = 0 THEN NULL ELSE 'd' || CAST(user_id AS VARCHAR) END AS uuid,
           CASE event_id % 3 WHEN 0 THEN 'PC' WHEN 1 THEN 'pc' ELSE 'mobile' END AS ctype,
           epoch_us(CAST(ts AS TIMESTAMP)) // 1000 AS ts,
           CASE event_type WHEN 'signup' THEN 'CIN' WHEN 'purchase' THEN 'COUT' WHEN 'click' THEN 'CLICK'
                           WHEN 'view' THEN 'VISIT' WHEN 'error' THEN 'ERROR' ELSE event_type END AS log_name
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), ordered AS (
    SELECT *, coalesce(CASE WHEN upper(ctype) = 'PC' THEN ip ELSE uuid END, 'null') AS base,
           row_number() OVER (PARTITION BY ip ORDER BY ts, event_id, user_id, log_name) AS rn
    FROM ev
), walk AS (
    SELECT ip, rn, event_id, ts, log_name,
           base || '_' || CAST(ts AS VARCHAR) AS session_id, ts AS start_ts, CAST(1 AS BIGINT) AS seq,
           log_name = 'CIN' AS latched,
           ts + CASE WHEN log_name = 'CIN' THEN 10800000 ELSE 1800000 END AS expire_at
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.ip, o.rn, o.event_id, o.ts, o.log_name,
           CASE WHEN o.ts > w.expire_at THEN o.base || '_' || CAST(o.ts AS VARCHAR) ELSE w.session_id END,
           CASE WHEN o.ts > w.expire_at THEN o.ts ELSE w.start_ts END,
           CASE WHEN o.ts > w.expire_at THEN 1 ELSE w.seq + 1 END,
           o.log_name = 'CIN' OR (o.ts <= w.expire_at AND w.latched),
           o.ts + CASE WHEN o.log_name = 'CIN' THEN 10800000
                       WHEN o.log_name = 'COUT' THEN 1800000
                       WHEN o.ts <= w.expire_at AND w.latched THEN 10800000
                       ELSE 1800000 END
    FROM walk w JOIN ordered o ON o.ip = w.ip AND o.rn = w.rn + 1
)
SELECT event_id, ip, ts, session_id, start_ts, seq FROM walk
