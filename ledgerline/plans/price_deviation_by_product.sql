-- Item prices against catalogue prices per product in both tables.
WITH listed AS (SELECT product_id, MIN(price) AS min_list_price, MAX(price) AS max_list_price
                FROM shop_products GROUP BY product_id)
SELECT oi.product_id, COUNT(*) AS lines, MIN(oi.price) AS min_item_price,
       MAX(oi.price) AS max_item_price, MIN(l.min_list_price) AS min_list_price,
       MAX(l.max_list_price) AS max_list_price,
       COUNT(*) FILTER (WHERE oi.price < l.min_list_price) AS lines_below_list
FROM shop_order_items oi JOIN listed l ON oi.product_id = l.product_id
GROUP BY oi.product_id
