-- amounts: revenue, cumulative_revenue
SELECT *, lag(cumulative_ltv_per_customer) OVER life AS previous_ltv
FROM cohort_ltv
WINDOW life AS (PARTITION BY cohort_month, acquisition_channel ORDER BY months_since_first_order)
QUALIFY previous_ltv - cumulative_ltv_per_customer > 0.0001
