-- Status requests answered with the sender's order counts.
WITH req AS (SELECT DISTINCT seq, email FROM store_requests WHERE action = 'status' AND email IS NOT NULL),
per AS (
  SELECT lower(email) AS k, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE status = 'CREATED') AS created,
         COUNT(*) FILTER (WHERE status = 'PENDING') AS pending,
         COUNT(*) FILTER (WHERE status = 'COMPLETE') AS completed
  FROM shop_orders GROUP BY 1)
SELECT r.seq, r.email, CAST(COALESCE(orders, 0) AS BIGINT) AS orders, CAST(COALESCE(created, 0) AS BIGINT) AS created,
       CAST(COALESCE(pending, 0) AS BIGINT) AS pending, CAST(COALESCE(completed, 0) AS BIGINT) AS completed
FROM req r LEFT JOIN per p ON p.k = lower(r.email)
