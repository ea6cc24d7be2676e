-- Each category's share of the day's categorised revenue.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(order_date,
            '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?')
       THEN TRY_CAST(CASE WHEN length(order_date) = 10 THEN order_date || 'T00:00:00Z'
                          WHEN regexp_matches(order_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN order_date
                          ELSE order_date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS order_ts FROM shop_orders),
c AS (SELECT CAST(o.order_ts AS DATE) AS order_day, p.category,
             CAST(SUM(CAST(oi.quantity AS BIGINT) * oi.price) AS BIGINT) AS revenue
      FROM shop_order_items oi
      JOIN timed o ON oi.order_id = o.order_id
      JOIN shop_products p ON oi.product_id = p.product_id
      WHERE o.order_ts IS NOT NULL
      GROUP BY 1, 2)
SELECT order_day, category, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY order_day) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / SUM(revenue) OVER (PARTITION BY order_day) END AS share
FROM c
