-- Link pairs stored more than once.
SELECT product_id, category_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM product_categories GROUP BY 1, 2 HAVING COUNT(*) > 1
