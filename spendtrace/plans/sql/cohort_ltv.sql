-- amounts: revenue, cumulative_revenue
WITH members AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month, acquisition_channel)
               AS cohort_size
    FROM customer_orders
    WHERE cohort_month IS NOT NULL
),
ages AS (
    SELECT cohort_month, acquisition_channel, months_since_first_order, cohort_size,
           count(DISTINCT customer_id) AS active_customers, sum(revenue) AS revenue
    FROM members
    GROUP BY ALL
)
SELECT cohort_month || '|' || acquisition_channel || '|' || months_since_first_order AS cohort_key,
       *, sum(revenue) OVER life AS cumulative_revenue,
       active_customers / nullif(cohort_size, 0) AS retention_rate,
       cumulative_revenue::DOUBLE / nullif(cohort_size, 0) AS cumulative_ltv_per_customer
FROM ages
WINDOW life AS (PARTITION BY cohort_month, acquisition_channel ORDER BY months_since_first_order)
