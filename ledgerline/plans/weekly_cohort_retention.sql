-- Customers by first order week and how many order in each later week.
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(order_date,
            '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?')
       THEN TRY_CAST(CASE WHEN length(order_date) = 10 THEN order_date || 'T00:00:00Z'
                          WHEN regexp_matches(order_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN order_date
                          ELSE order_date || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS order_ts FROM shop_orders),
w AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_ts) AS DATE) AS week
      FROM timed WHERE order_ts IS NOT NULL),
f AS (SELECT customer_id, MIN(week) AS cohort_week FROM w GROUP BY customer_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset,
       COUNT(*) AS active_customers, MIN(s.cohort_size) AS cohort_size
FROM w JOIN f ON w.customer_id = f.customer_id JOIN s ON s.cohort_week = f.cohort_week
GROUP BY 1, 2
