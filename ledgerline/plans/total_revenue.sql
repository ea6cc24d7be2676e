-- Total revenue: quantity times the line's own price over every item row.
SELECT CAST(SUM(CAST(quantity AS BIGINT) * CAST(price AS BIGINT)) AS BIGINT) AS total_revenue
FROM shop_order_items
