-- amounts: spend, revenue, spend_28d, revenue_28d
WITH days AS (
    SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day
    FROM channel_daily
),
spine AS (
    SELECT date_day, unnest((SELECT list(channel) FROM every_channel)) AS channel FROM days
),
filled AS (
    SELECT date_day, channel, coalesce(spend, 0) AS spend, coalesce(revenue, 0) AS revenue,
           coalesce(new_customers, 0) AS new_customers
    FROM spine LEFT JOIN channel_daily USING (date_day, channel)
)
SELECT *, sum(spend) OVER recent AS spend_28d, sum(revenue) OVER recent AS revenue_28d,
       (sum(new_customers) OVER recent)::BIGINT AS new_customers_28d,
       revenue_28d::DOUBLE / nullif(spend_28d, 0) AS roas_28d,
       spend_28d::DOUBLE / nullif(new_customers_28d, 0) AS cac_28d
FROM filled
WINDOW recent AS (PARTITION BY channel ORDER BY date_day ROWS 27 PRECEDING)
