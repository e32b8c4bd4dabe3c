-- The ten best-selling products for every beginning of a word in a product's name.
WITH sold AS (SELECT product_id, SUM(quantity) AS units FROM order_lines GROUP BY 1),
words AS (SELECT product_id, name, unnest(string_split(lower(name), ' ')) AS word FROM products),
prefixes AS (SELECT DISTINCT product_id, name, word[1:n] AS prefix
             FROM (SELECT *, unnest(range(1, length(word) + 1)) AS n FROM words)),
ranked AS (SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY coalesce(units, 0) DESC, product_id) AS INT) AS rank,
                  product_id, name, CAST(coalesce(units, 0) AS BIGINT) AS units
           FROM prefixes LEFT JOIN sold USING (product_id))
SELECT * FROM ranked WHERE rank <= 10
