-- Payout rows for delivered orders.
SELECT e.order_id, e.courier_address, e.amount,
       CAST(e.amount * 8 // 10 AS BIGINT) AS owner_share,
       CAST(e.amount * 2 // 10 AS BIGINT) AS courier_share,
       CAST(e.amount - e.amount * 8 // 10 - e.amount * 2 // 10 AS BIGINT) AS remainder
FROM escrow e JOIN shop_orders o ON o.order_id = e.order_id
WHERE o.status = 'COMPLETE' AND e.amount IS NOT NULL
