-- Visits of each sender: requests at most 30 minutes apart.
WITH requests AS (SELECT DISTINCT seq, ts, lower(email) AS email, action FROM store_requests WHERE email IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS is_new FROM requests WINDOW w AS (PARTITION BY email ORDER BY ts, seq)),
numbered AS (SELECT *, SUM(CAST(is_new AS INT)) OVER (PARTITION BY email ORDER BY ts, seq) AS visit FROM marked)
SELECT email, MIN(ts), MAX(ts), COUNT(*), COUNT(*) FILTER (action = 'search'), COUNT(*) FILTER (action = 'order'), COUNT(*) FILTER (action = 'pay')
FROM numbered GROUP BY email, visit
