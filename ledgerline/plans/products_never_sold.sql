-- Catalogue ids no item refers to, with row count and price range.
SELECT product_id, COUNT(*) AS product_rows, MIN(price) AS min_price, MAX(price) AS max_price
FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items oi WHERE oi.product_id = p.product_id)
GROUP BY product_id
