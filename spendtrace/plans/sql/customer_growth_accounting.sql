WITH active AS (
    SELECT DISTINCT customer_id, acquisition_channel, cohort_month,
           date_trunc('month', order_date)::DATE AS month
    FROM customer_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
states AS (
    SELECT *
    FROM (SELECT *, true AS is_active FROM active)
    FULL JOIN (
        SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month), true AS was_active FROM active
    ) USING (customer_id, acquisition_channel, cohort_month, month)
)
SELECT month, acquisition_channel,
       count(*) FILTER (month = cohort_month) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (was_active IS NULL AND month > cohort_month) AS returning_customers,
       count(*) FILTER (is_active IS NULL) AS lapsed_customers,
       count(is_active) AS active_customers
FROM states
WHERE month <= (SELECT max(month) FROM active)
GROUP BY ALL
