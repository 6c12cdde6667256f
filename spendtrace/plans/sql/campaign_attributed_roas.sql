-- amounts: spend, platform_conversion_value, traced_revenue
WITH entries AS (
    SELECT date_day AS day, * FROM dedupe_campaign_days
    UNION ALL BY NAME
    SELECT order_date AS day, touch_channel AS channel, touch_campaign AS campaign_id, order_id,
           revenue
    FROM last_paid_touch
    WHERE touch_campaign IS NOT NULL
),
campaigns AS (
    SELECT channel, campaign_id, coalesce(sum(spend), 0) AS spend,
           coalesce(sum(platform_conversion_value), 0) AS platform_conversion_value,
           count(order_id) AS traced_orders, coalesce(sum(revenue), 0) AS traced_revenue
    FROM entries
    WHERE day BETWEEN (SELECT min(started_at)::DATE FROM distinct_sessions)
                  AND (SELECT max(started_at)::DATE FROM distinct_sessions)
    GROUP BY ALL
)
SELECT *, platform_conversion_value::DOUBLE / nullif(spend, 0) AS platform_roas,
       traced_revenue::DOUBLE / nullif(spend, 0) AS attributed_roas,
       spend > 0 AND traced_orders = 0 AS untraced
FROM campaigns
