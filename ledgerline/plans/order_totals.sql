-- Lines, distinct products, units and amount per order id of the items.
SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS distinct_products,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS amount
FROM shop_order_items GROUP BY order_id
