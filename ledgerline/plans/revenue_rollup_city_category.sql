-- Revenue and units by city and category with city subtotals and a grand total.
WITH j AS (
  SELECT c.city, p.category, CAST(oi.quantity AS BIGINT) * oi.price AS amount, oi.quantity
  FROM shop_orders o
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN shop_order_items oi ON o.order_id = oi.order_id
  JOIN shop_products p ON oi.product_id = p.product_id),
g AS (SELECT city, category, CAST(SUM(amount) AS BIGINT) AS revenue,
             CAST(SUM(quantity) AS BIGINT) AS units_sold
      FROM j GROUP BY city, category)
SELECT city, category, 0 AS level, revenue, units_sold FROM g
UNION ALL
SELECT city, NULL, 1, CAST(SUM(revenue) AS BIGINT), CAST(SUM(units_sold) AS BIGINT) FROM g GROUP BY city
UNION ALL
SELECT NULL, NULL, 2, CAST(SUM(revenue) AS BIGINT), CAST(SUM(units_sold) AS BIGINT) FROM g
