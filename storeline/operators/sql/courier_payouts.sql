-- Settled orders and earnings per courier wallet.
SELECT e.courier_address, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(e.amount) AS BIGINT) AS amount_total,
       CAST(SUM(e.amount * 2 // 10) AS BIGINT) AS courier_total
FROM escrow e JOIN shop_orders o ON o.order_id = e.order_id
WHERE o.status = 'COMPLETE' AND e.amount IS NOT NULL AND e.courier_address IS NOT NULL
GROUP BY 1
