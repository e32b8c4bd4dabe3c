-- Buyers with orders on at least two UTC days.
SELECT lower(email) AS email, COUNT(*) AS orders, COUNT(DISTINCT CAST(created_at AS DATE)) AS order_days,
       CAST(MAX(CAST(created_at AS DATE)) - MIN(CAST(created_at AS DATE)) AS INTEGER) AS days_between
FROM shop_orders GROUP BY 1 HAVING COUNT(DISTINCT CAST(created_at AS DATE)) > 1
