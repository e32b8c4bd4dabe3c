-- Lower-cased category names held by several ids.
SELECT lower(name) AS name_key, list_sort(list(DISTINCT category_id)) AS category_ids,
       list_sort(list(DISTINCT name)) AS names
FROM categories GROUP BY 1 HAVING COUNT(DISTINCT category_id) > 1
