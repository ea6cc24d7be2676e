-- Customer ids that never ordered, with their number of customer rows.
SELECT customer_id, COUNT(*) AS customer_rows
FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
GROUP BY customer_id
