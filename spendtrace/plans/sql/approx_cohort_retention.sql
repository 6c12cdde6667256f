WITH weeks AS (
    SELECT date_trunc('week', first_order_date)::DATE AS cohort_week, acquisition_channel,
           ((order_date - cohort_week) // 7)::INTEGER AS weeks_since_first_order, customer_id
    FROM customer_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
activity AS (
    SELECT * EXCLUDE (customer_id), count(DISTINCT customer_id) AS active_customers
    FROM weeks
    GROUP BY ALL
)
SELECT *, max(active_customers) OVER (PARTITION BY cohort_week, acquisition_channel) AS cohort_size,
       active_customers / cohort_size AS retention_rate
FROM activity
