-- Ids landed with more than one distinct attribute set.
SELECT 'customer' AS entity, CAST(customer_id AS BIGINT) AS id,
       COUNT(DISTINCT (customer_name, city)) AS versions, COUNT(*) AS rows
FROM shop_customers GROUP BY customer_id HAVING COUNT(DISTINCT (customer_name, city)) >= 2
UNION ALL
SELECT 'product', CAST(product_id AS BIGINT),
       COUNT(DISTINCT (product_name, category, price)), COUNT(*)
FROM shop_products GROUP BY product_id HAVING COUNT(DISTINCT (product_name, category, price)) >= 2
