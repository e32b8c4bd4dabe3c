-- Sales by month, category and status with all subtotals; lines count once where no category is given.
WITH lines AS (
  SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.quantity * p.price AS revenue, o.status, lower(o.email) AS buyer,
         CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS month
  FROM order_lines l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)),
shelved AS (SELECT * FROM lines JOIN (SELECT DISTINCT product_id, category_id FROM product_categories) USING (product_id))
SELECT month, category_id, status, COUNT(DISTINCT order_id), COUNT(DISTINCT buyer), CAST(SUM(quantity) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(38,4))
FROM shelved GROUP BY GROUPING SETS ((month, category_id, status), (month, category_id), (category_id, status), (category_id))
UNION ALL
SELECT month, NULL, status, COUNT(DISTINCT order_id), COUNT(DISTINCT buyer), CAST(SUM(quantity) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(38,4))
FROM lines GROUP BY GROUPING SETS ((month, status), (month), (status), ()) HAVING COUNT(*) > 0
