-- Products with no link row.
SELECT product_id, name, price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_categories pc WHERE pc.product_id = p.product_id)
