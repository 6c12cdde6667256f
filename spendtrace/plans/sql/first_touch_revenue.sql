-- amounts: spend, own_revenue, first_touch_revenue
WITH entries (day, channel, cost, own, first_touch) AS (
    SELECT date_day, channel, spend, 0, 0 FROM ad_spend_unioned
    UNION ALL SELECT order_date, channel, 0, revenue, 0 FROM customer_orders
    UNION ALL SELECT order_date, acquisition_channel, 0, 0, revenue FROM customer_orders
)
SELECT date_trunc('month', day)::DATE AS month, channel, coalesce(sum(cost), 0) AS spend,
       coalesce(sum(own), 0) AS own_revenue, coalesce(sum(first_touch), 0) AS first_touch_revenue,
       own_revenue::DOUBLE / nullif(spend, 0) AS own_roas,
       first_touch_revenue::DOUBLE / nullif(spend, 0) AS first_touch_roas
FROM entries
WHERE day IS NOT NULL
GROUP BY month, channel
