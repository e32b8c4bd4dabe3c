-- Buyer emails with no current account.
SELECT lower(o.email) AS email, CAST(COUNT(*) AS BIGINT) AS orders, MAX(o.created_at) AS last_order
FROM shop_orders o
WHERE lower(o.email) NOT IN (SELECT lower(email) FROM accounts)
GROUP BY 1
