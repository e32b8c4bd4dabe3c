-- Order lines at current catalog prices.
SELECT l.order_id, l.line_no, l.product_id, l.quantity, p.price AS unit_price,
       CAST(p.price * l.quantity AS DECIMAL(38,4)) AS line_value
FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
