-- Ordering, new and returning customers per UTC order day.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(order_date,
            '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?')
       THEN TRY_CAST(CASE WHEN length(order_date) = 10 THEN order_date || 'T00:00:00Z'
                          WHEN regexp_matches(order_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN order_date
                          ELSE order_date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS order_ts FROM shop_orders),
d AS (SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS order_day FROM timed
      WHERE order_ts IS NOT NULL),
f AS (SELECT customer_id, MIN(order_day) AS first_day FROM d GROUP BY customer_id)
SELECT d.order_day, COUNT(*) AS active_customers,
       COUNT(*) FILTER (WHERE d.order_day = f.first_day) AS new_customers,
       COUNT(*) FILTER (WHERE d.order_day <> f.first_day) AS returning_customers
FROM d JOIN f ON d.customer_id = f.customer_id
GROUP BY d.order_day
