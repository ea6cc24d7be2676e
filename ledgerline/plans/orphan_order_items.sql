-- Item rows whose order id matches no order row.
SELECT order_item_id, order_id, product_id, quantity, price
FROM shop_order_items oi
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = oi.order_id)
