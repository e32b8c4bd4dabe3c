-- Ten products with the most delivered units.
WITH sold AS (
  SELECT p.product_id, p.name, CAST(SUM(l.quantity) AS BIGINT) AS sold
  FROM order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  JOIN products p ON p.product_id = l.product_id
  GROUP BY p.product_id, p.name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name, product_id) AS INTEGER) AS rank, product_id, name, sold
FROM sold WHERE sold > 0
ORDER BY rank LIMIT 10
