-- Stored total against lines priced at current prices.
WITH sums AS (
  SELECT l.order_id, SUM(p.price * l.quantity) AS recomputed
  FROM order_lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1)
SELECT o.order_id, CAST(o.price AS DECIMAL(38,4)) AS stored,
       CAST(COALESCE(s.recomputed, 0) AS DECIMAL(38,4)) AS recomputed,
       CAST(o.price - COALESCE(s.recomputed, 0) AS DECIMAL(38,4)) AS difference
FROM shop_orders o LEFT JOIN sums s USING (order_id)
