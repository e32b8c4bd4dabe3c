-- Delivered units and revenue at current prices per category id.
WITH delivered AS (
  SELECT l.product_id, l.quantity
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status = 'COMPLETE'),
per_cat AS (
  SELECT pc.category_id, SUM(d.quantity) AS units, SUM(d.quantity * p.price) AS revenue
  FROM product_categories pc
  JOIN delivered d ON d.product_id = pc.product_id
  LEFT JOIN products p ON p.product_id = pc.product_id
  GROUP BY pc.category_id)
SELECT c.category_id, c.name, CAST(COALESCE(units, 0) AS BIGINT) AS units,
       CAST(COALESCE(revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM categories c LEFT JOIN per_cat USING (category_id)
