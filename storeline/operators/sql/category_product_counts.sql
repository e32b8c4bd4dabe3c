-- Distinct products and link rows per category.
SELECT c.category_id, c.name, CAST(COUNT(DISTINCT pc.product_id) AS BIGINT) AS products,
       CAST(COUNT(pc.product_id) AS BIGINT) AS links
FROM categories c LEFT JOIN product_categories pc ON pc.category_id = c.category_id
GROUP BY c.category_id, c.name
