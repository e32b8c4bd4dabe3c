-- Integrity violations across the stored tables.
SELECT 'products' AS "table", 'duplicate name' AS rule, CAST(p.product_id AS VARCHAR) AS item
FROM products p WHERE EXISTS (SELECT 1 FROM products q WHERE lower(q.name) = lower(p.name) AND q.product_id < p.product_id)
UNION ALL SELECT 'product_categories', 'missing product', pc.product_id || ':' || pc.category_id
FROM product_categories pc WHERE pc.product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'product_categories', 'missing category', pc.product_id || ':' || pc.category_id
FROM product_categories pc WHERE pc.category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'order_lines', 'missing order', l.order_id || ':' || l.line_no
FROM order_lines l WHERE l.order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'order_lines', 'missing product', l.order_id || ':' || l.line_no
FROM order_lines l WHERE l.product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'order_lines', 'bad quantity', l.order_id || ':' || l.line_no
FROM order_lines l WHERE l.quantity < 1
UNION ALL SELECT 'shop_orders', 'bad status', CAST(o.order_id AS VARCHAR)
FROM shop_orders o WHERE o.status IS NULL OR o.status NOT IN ('CREATED', 'PENDING', 'COMPLETE')
UNION ALL SELECT 'shop_orders', 'no lines', CAST(o.order_id AS VARCHAR)
FROM shop_orders o WHERE o.order_id NOT IN (SELECT order_id FROM order_lines)
UNION ALL SELECT 'shop_orders', 'no escrow', CAST(o.order_id AS VARCHAR)
FROM shop_orders o WHERE o.order_id NOT IN (SELECT order_id FROM escrow)
UNION ALL SELECT 'escrow', 'missing order', CAST(e.order_id AS VARCHAR)
FROM escrow e WHERE e.order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL SELECT 'escrow', 'unpaid but picked up', CAST(e.order_id AS VARCHAR)
FROM escrow e JOIN shop_orders o USING (order_id) WHERE o.status <> 'CREATED' AND NOT e.paid
UNION ALL SELECT 'escrow', 'amount mismatch', CAST(e.order_id AS VARCHAR)
FROM escrow e JOIN shop_orders o USING (order_id)
WHERE e.paid AND (e.amount IS NULL OR e.amount <> CAST(floor(o.price) AS BIGINT))
UNION ALL SELECT 'accounts', 'duplicate email', CAST(a.user_id AS VARCHAR)
FROM accounts a WHERE EXISTS (SELECT 1 FROM accounts b WHERE lower(b.email) = lower(a.email) AND b.user_id < a.user_id)
UNION ALL SELECT 'user_roles', 'missing account', ur.user_id || ':' || ur.role_id
FROM user_roles ur WHERE ur.user_id NOT IN (SELECT user_id FROM accounts)
UNION ALL SELECT 'user_roles', 'missing role', ur.user_id || ':' || ur.role_id
FROM user_roles ur WHERE ur.role_id NOT IN (SELECT role_id FROM roles)
