-- amounts: revenue
WITH spaced AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_number)
               AS gap
    FROM customer_orders
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, first_order_date, acquisition_channel, max(order_date) AS last_order_date,
       count(*) AS orders, count(*) FILTER (revenue < 0) AS refunds,
       coalesce(sum(revenue), 0) AS revenue, count(DISTINCT channel)::INTEGER AS channels_used,
       median(nullif(gap, 0)::DOUBLE) AS median_gap_days
FROM spaced
GROUP BY ALL
