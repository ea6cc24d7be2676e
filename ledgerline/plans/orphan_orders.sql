-- Order rows whose customer id matches no customer row.
SELECT order_id, customer_id, order_date
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
