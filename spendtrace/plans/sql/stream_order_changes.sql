-- amounts: revenue
SELECT order_date, channel, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM order_changes_merge
WHERE order_date IS NOT NULL
GROUP BY order_date, channel
