-- amounts: total_spend, total_revenue
WITH days AS (
    SELECT date_day, sum(spend) AS total_spend, sum(revenue) AS total_revenue,
           sum(orders)::BIGINT AS total_orders, sum(new_customers)::BIGINT AS new_customers,
           sum(if(channel IN ('meta', 'google'), new_customers, 0))::BIGINT AS paid_new_customers
    FROM channel_daily
    GROUP BY date_day
)
SELECT *, total_revenue::DOUBLE / nullif(total_spend, 0) AS mer,
       total_spend::DOUBLE / nullif(new_customers, 0) AS blended_cac
FROM days
