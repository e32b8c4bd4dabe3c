-- Requests refused because the sender lacks the role the action needs.
WITH req AS (SELECT DISTINCT seq, email, action FROM store_requests),
need AS (
  SELECT *, CASE
    WHEN action IN ('update', 'product_statistics', 'category_statistics') THEN 'owner'
    WHEN action IN ('search', 'order', 'status', 'pay', 'deliver') THEN 'customer'
    WHEN action IN ('orders_to_deliver', 'pick_up') THEN 'courier' END AS role
  FROM req),
granted AS (
  SELECT DISTINCT lower(a.email) AS k, ro.name AS role
  FROM accounts a JOIN user_roles ur ON ur.user_id = a.user_id JOIN roles ro ON ro.role_id = ur.role_id)
SELECT n.seq, n.email, n.action,
       CASE WHEN EXISTS (SELECT 1 FROM granted g WHERE g.k = lower(n.email) AND g.role = n.role)
            THEN NULL ELSE 'Missing Authorization Header' END AS error
FROM need n
