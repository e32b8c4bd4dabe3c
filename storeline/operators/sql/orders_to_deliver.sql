-- Orders waiting for a courier.
SELECT order_id, email FROM shop_orders WHERE status = 'CREATED' ORDER BY order_id
