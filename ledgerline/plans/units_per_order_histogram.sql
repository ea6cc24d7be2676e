-- Orders and amount per total units per order.
WITH t AS (SELECT order_id, CAST(SUM(quantity) AS BIGINT) AS units,
                  CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS amount
           FROM shop_order_items GROUP BY order_id)
SELECT units, COUNT(*) AS orders, CAST(SUM(amount) AS BIGINT) AS amount FROM t GROUP BY units
