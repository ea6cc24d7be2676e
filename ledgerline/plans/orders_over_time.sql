-- Order rows per minute of order time (ISO text with a leading date, UTC when
-- no offset is given); unreadable times form one NULL group, sorted last.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(order_date,
              '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?)?')
         THEN TRY_CAST(CASE WHEN length(order_date) = 10 THEN order_date || 'T00:00:00Z'
                            WHEN regexp_matches(order_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN order_date
                            ELSE order_date || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM shop_orders)
SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AS order_minute, COUNT(*) AS order_count
FROM t GROUP BY 1 ORDER BY 1 NULLS LAST
