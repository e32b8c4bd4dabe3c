-- CREATED orders whose escrow is unpaid or absent.
SELECT o.order_id, o.email, o.price, o.created_at FROM shop_orders o
WHERE o.status = 'CREATED'
  AND NOT EXISTS (SELECT 1 FROM escrow e WHERE e.order_id = o.order_id AND e.paid)
