-- amounts: spend
WITH costed AS (
    SELECT *, (SELECT coalesce(sum(spend), 0) FROM ad_spend_unioned
               WHERE channel = acquisition_channel
                 AND date_trunc('month', date_day) = cohort_month) AS spend
    FROM cohort_ltv
    WHERE acquisition_channel IN ('meta', 'google') AND months_since_first_order IS NOT NULL
)
SELECT cohort_month, acquisition_channel, spend, cohort_size,
       spend::DOUBLE / nullif(cohort_size, 0) AS cac,
       last(cumulative_ltv_per_customer ORDER BY months_since_first_order) AS ltv_to_date,
       ltv_to_date / nullif(cac, 0) AS ltv_to_cac,
       min(months_since_first_order) FILTER (cumulative_revenue >= spend) AS payback_month
FROM costed
GROUP BY cohort_month, acquisition_channel, spend, cohort_size
