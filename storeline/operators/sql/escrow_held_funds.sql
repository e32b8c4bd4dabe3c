-- Paid escrow not yet released, per status.
SELECT o.status, CAST(COUNT(*) AS BIGINT) AS orders, CAST(COALESCE(SUM(e.amount), 0) AS BIGINT) AS held
FROM escrow e JOIN shop_orders o ON o.order_id = e.order_id
WHERE e.paid AND o.status <> 'COMPLETE' GROUP BY 1
