-- Names and cities shared by two or more customer ids.
SELECT customer_name, city, COUNT(DISTINCT customer_id) AS customer_count,
       list_sort(array_agg(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)) AS customer_ids
FROM shop_customers
GROUP BY customer_name, city
HAVING COUNT(DISTINCT customer_id) >= 2
