-- Every product with all its linked category names (search with no parameters).
WITH names AS (
  SELECT pc.product_id, list_sort(list(c.name)) AS categories
  FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id GROUP BY 1)
SELECT p.product_id, p.name, p.price, COALESCE(n.categories, []::VARCHAR[]) AS categories
FROM products p LEFT JOIN names n USING (product_id)
