-- Orders, spend and first and last order time per customer id.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(order_date,
            '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?')
       THEN TRY_CAST(CASE WHEN length(order_date) = 10 THEN order_date || 'T00:00:00Z'
                          WHEN regexp_matches(order_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN order_date
                          ELSE order_date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS order_ts FROM shop_orders)
SELECT o.customer_id, COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(CAST(oi.quantity AS BIGINT) * oi.price) AS BIGINT) AS spend,
       MIN(o.order_ts) AS first_order_ts, MAX(o.order_ts) AS last_order_ts
FROM timed o LEFT JOIN shop_order_items oi ON o.order_id = oi.order_id
GROUP BY o.customer_id
