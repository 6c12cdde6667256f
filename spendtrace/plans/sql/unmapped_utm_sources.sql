-- amounts: revenue
SELECT utm_source, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(revenue), 0) AS revenue,
       min(order_date) AS first_seen, max(order_date) AS last_seen
FROM stage_orders
WHERE channel = 'other'
GROUP BY utm_source
