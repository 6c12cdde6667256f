WITH customers AS (
    SELECT acquisition_channel,
           min(order_date) FILTER (revenue > 0 AND order_date > first_order_date) AS reorder_date,
           first_order_date
    FROM customer_orders
    WHERE customer_id IS NOT NULL AND first_order_date IS NOT NULL
    GROUP BY customer_id, acquisition_channel, first_order_date
),
durations AS (
    SELECT *, coalesce(reorder_date, (SELECT max(order_date) FROM customer_orders))
               - first_order_date AS duration
    FROM customers
),
reorders AS (
    SELECT acquisition_channel, duration::INTEGER AS days, count(*) AS reordered
    FROM durations
    WHERE reorder_date IS NOT NULL
    GROUP BY ALL
),
risks AS (
    SELECT acquisition_channel, days,
           (SELECT count(*) FROM durations AS d
            WHERE d.acquisition_channel = r.acquisition_channel AND duration >= days) AS at_risk,
           reordered
    FROM reorders AS r
)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY days)
           AS waiting_share
FROM risks
