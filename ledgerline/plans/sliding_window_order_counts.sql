-- Order rows in 10-minute windows sliding every 5 minutes.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(order_date,
            '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?')
       THEN TRY_CAST(CASE WHEN length(order_date) = 10 THEN order_date || 'T00:00:00Z'
                          WHEN regexp_matches(order_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN order_date
                          ELSE order_date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS order_ts FROM shop_orders),
b AS (SELECT time_bucket(INTERVAL 5 MINUTE, order_ts) AS start5 FROM timed WHERE order_ts IS NOT NULL),
w AS (SELECT start5 AS window_start FROM b
      UNION ALL SELECT start5 - INTERVAL 5 MINUTE FROM b)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, COUNT(*) AS order_count
FROM w GROUP BY window_start
