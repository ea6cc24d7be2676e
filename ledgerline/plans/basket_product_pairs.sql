-- Orders holding both products of each pair.
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b2.product_id AS product_b, COUNT(*) AS orders
FROM b a JOIN b b2 ON a.order_id = b2.order_id AND a.product_id < b2.product_id
GROUP BY a.product_id, b2.product_id
