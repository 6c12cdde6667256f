-- amounts: revenue
SELECT customer_id, min(order_id) FILTER (is_first_order) AS first_order_id, first_order_date,
       acquisition_channel, max(order_date) AS last_order_date, count(*) AS orders,
       coalesce(sum(revenue), 0) AS revenue
FROM customer_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id, first_order_date, acquisition_channel
