-- Ordering customers and repeat customers per city.
WITH per AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM shop_orders GROUP BY customer_id),
     cities AS (SELECT DISTINCT customer_id, city FROM shop_customers)
SELECT c.city, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM per JOIN cities c ON per.customer_id = c.customer_id
GROUP BY c.city
