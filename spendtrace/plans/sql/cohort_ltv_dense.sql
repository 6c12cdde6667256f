-- amounts: revenue, cumulative_revenue
WITH spine AS (
    SELECT cohort_month, acquisition_channel,
           unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(order_date) FROM stage_orders))
           ))::INTEGER AS months_since_first_order,
           cohort_size
    FROM (SELECT DISTINCT cohort_month, acquisition_channel, cohort_size FROM cohort_ltv)
),
filled AS (
    SELECT spine.*, coalesce(active_customers, 0) AS active_customers,
           coalesce(revenue, 0) AS revenue
    FROM spine
    LEFT JOIN cohort_ltv USING (cohort_month, acquisition_channel, months_since_first_order)
)
SELECT *, sum(revenue) OVER life AS cumulative_revenue,
       active_customers / nullif(cohort_size, 0) AS retention_rate,
       cumulative_revenue::DOUBLE / nullif(cohort_size, 0) AS cumulative_ltv_per_customer
FROM filled
WINDOW life AS (PARTITION BY cohort_month, acquisition_channel ORDER BY months_since_first_order)
