-- amounts: revenue
SELECT a.channel AS from_channel, b.channel AS to_channel, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY a.channel) AS share,
       coalesce(sum(b.revenue), 0) AS revenue,
       sum(b.order_date - a.order_date) / count(*) AS mean_gap_days
FROM customer_orders AS a
JOIN customer_orders AS b ON a.customer_id = b.customer_id AND a.order_number + 1 = b.order_number
WHERE a.order_date IS NOT NULL AND b.order_date IS NOT NULL
GROUP BY a.channel, b.channel
