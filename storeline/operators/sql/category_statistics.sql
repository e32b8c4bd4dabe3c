-- Every category name with delivered units, ranked by units then name.
WITH per_name AS (
  SELECT c.name,
         CAST(COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity END), 0) AS BIGINT) AS completed
  FROM categories c
  LEFT JOIN product_categories pc ON pc.category_id = c.category_id
  LEFT JOIN products p ON p.product_id = pc.product_id
  LEFT JOIN order_lines l ON l.product_id = p.product_id
  LEFT JOIN shop_orders o ON o.order_id = l.order_id
  GROUP BY c.name)
SELECT name, completed, CAST(ROW_NUMBER() OVER (ORDER BY completed DESC, name) AS INTEGER) AS rank
FROM per_name
ORDER BY rank
