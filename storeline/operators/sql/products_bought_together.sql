-- Every pair of products that share an order, with its lift.
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines
               WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)),
     each_one AS (SELECT product_id, COUNT(*) AS orders FROM items GROUP BY 1),
     pairs AS (SELECT a.product_id AS a, b.product_id AS b, COUNT(*) AS orders
               FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.a AS product_a, p.b AS product_b, p.orders, x.orders AS orders_a, y.orders AS orders_b,
       CAST(p.orders * (SELECT COUNT(DISTINCT order_id) FROM items) AS DOUBLE) / (x.orders * y.orders) AS lift
FROM pairs p JOIN each_one x ON x.product_id = p.a JOIN each_one y ON y.product_id = p.b
