-- Rows, distinct rows, copies, distinct ids and ids with several distinct rows per table.
SELECT 'shop_orders' AS table_name,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows,
       CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS copy_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS distinct_ids,
       (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders)
                               GROUP BY order_id HAVING COUNT(*) >= 2)) AS conflicting_ids
FROM (SELECT order_id, customer_id, order_date, COUNT(*) AS n FROM shop_orders GROUP BY order_id, customer_id, order_date)
UNION ALL
SELECT 'shop_order_items' AS table_name,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows,
       CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS copy_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT order_item_id FROM shop_order_items)) AS distinct_ids,
       (SELECT COUNT(*) FROM (SELECT order_item_id FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM shop_order_items)
                               GROUP BY order_item_id HAVING COUNT(*) >= 2)) AS conflicting_ids
FROM (SELECT order_item_id, order_id, product_id, quantity, price, COUNT(*) AS n FROM shop_order_items GROUP BY order_item_id, order_id, product_id, quantity, price)
UNION ALL
SELECT 'shop_customers' AS table_name,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows,
       CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS copy_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM shop_customers)) AS distinct_ids,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT customer_id, customer_name, city FROM shop_customers)
                               GROUP BY customer_id HAVING COUNT(*) >= 2)) AS conflicting_ids
FROM (SELECT customer_id, customer_name, city, COUNT(*) AS n FROM shop_customers GROUP BY customer_id, customer_name, city)
UNION ALL
SELECT 'shop_products' AS table_name,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows,
       CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS copy_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT product_id FROM shop_products)) AS distinct_ids,
       (SELECT COUNT(*) FROM (SELECT product_id FROM (SELECT DISTINCT product_id, product_name, category, price FROM shop_products)
                               GROUP BY product_id HAVING COUNT(*) >= 2)) AS conflicting_ids
FROM (SELECT product_id, product_name, category, price, COUNT(*) AS n FROM shop_products GROUP BY product_id, product_name, category, price)
