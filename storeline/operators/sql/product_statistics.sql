-- Units delivered and outstanding per ordered product name.
SELECT p.name,
       CAST(COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity END), 0) AS BIGINT) AS sold,
       CAST(COALESCE(SUM(CASE WHEN o.status <> 'COMPLETE' THEN l.quantity END), 0) AS BIGINT) AS waiting
FROM order_lines l
JOIN products p ON p.product_id = l.product_id
JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY p.name
ORDER BY p.name
