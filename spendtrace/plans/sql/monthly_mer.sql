-- amounts: spend, revenue
SELECT date_trunc('month', date_day)::DATE AS month, sum(total_spend) AS spend,
       sum(total_revenue) AS revenue, revenue::DOUBLE / nullif(spend, 0) AS mer
FROM blended_daily
GROUP BY month
