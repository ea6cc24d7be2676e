-- The ten product ids with the highest item revenue.
WITH p AS (SELECT product_id, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS revenue,
                  CAST(SUM(quantity) AS BIGINT) AS units_sold
           FROM shop_order_items GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, revenue, units_sold
FROM p ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
