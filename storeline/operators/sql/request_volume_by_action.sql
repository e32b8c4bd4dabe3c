-- Daily requests, distinct senders and anonymous requests per action.
WITH req AS (SELECT DISTINCT seq, ts, email, action FROM store_requests)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, action, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT lower(email)) AS BIGINT) AS senders,
       CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS anonymous
FROM req GROUP BY 1, 2
