-- Sessions of each customer's orders separated by more than 30 minutes.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(order_date,
            '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?')
       THEN TRY_CAST(CASE WHEN length(order_date) = 10 THEN order_date || 'T00:00:00Z'
                          WHEN regexp_matches(order_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN order_date
                          ELSE order_date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS order_ts FROM shop_orders),
d AS (SELECT DISTINCT customer_id, order_ts FROM timed WHERE order_ts IS NOT NULL),
t AS (SELECT customer_id, order_ts,
             LAG(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS prev FROM d),
s AS (SELECT customer_id, order_ts,
             SUM(CASE WHEN prev IS NULL OR order_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY customer_id ORDER BY order_ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM t)
SELECT o.customer_id, MIN(o.order_ts) AS session_start, MAX(o.order_ts) AS session_end,
       COUNT(*) AS orders, COUNT(DISTINCT o.order_id) AS distinct_orders
FROM timed o JOIN s ON o.customer_id = s.customer_id AND o.order_ts = s.order_ts
GROUP BY o.customer_id, s.session
