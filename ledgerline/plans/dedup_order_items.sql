-- Order items without exact copies.
SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM shop_order_items
