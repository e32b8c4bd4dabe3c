-- Orders and stored totals per UTC day and status.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, status,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(price) AS DECIMAL(38,4)) AS value
FROM shop_orders GROUP BY 1, 2
