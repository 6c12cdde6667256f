-- amounts: spend, claimed_conversions, claimed_value, recorded_revenue, value_gap
WITH months AS (
    SELECT date_trunc('month', date_day)::DATE AS month, channel, sum(spend) AS spend,
           sum(platform_conversions) AS claimed_conversions,
           sum(platform_conversion_value) AS claimed_value,
           sum(orders)::BIGINT AS recorded_orders, sum(revenue) AS recorded_revenue
    FROM channel_daily
    WHERE date_day IS NOT NULL AND channel IN ('meta', 'google')
    GROUP BY ALL
)
SELECT *, claimed_value - recorded_revenue AS value_gap,
       claimed_value::DOUBLE / nullif(recorded_revenue, 0) AS claim_ratio,
       value_gap::DOUBLE / nullif(spend, 0) AS roas_gap
FROM months
