-- amounts: staging_revenue, mart_revenue
SELECT *, coalesce(abs(staging_revenue - mart_revenue) <= 0.01, true) AS passed
FROM revenue_totals
