-- amounts: spend, platform_conversions, platform_conversion_value, revenue, new_customer_revenue
WITH events AS (
    SELECT *, date_day IS NULL AS undated_ads FROM ad_spend_unioned
    UNION ALL BY NAME
    SELECT order_date AS date_day, channel, revenue, is_first_order, false AS undated_ads
    FROM customer_orders
),
summed AS (
    SELECT date_day, channel,
           coalesce(sum(spend), 0) AS spend,
           coalesce(sum(COLUMNS('^(impressions|clicks)$')), 0)::BIGINT AS '\0',
           coalesce(sum(COLUMNS('^platform_.*')), 0) AS '\0',
           count(is_first_order) AS orders,
           coalesce(sum(revenue), 0) AS revenue,
           count(*) FILTER (is_first_order) AS new_customers,
           coalesce(sum(revenue) FILTER (is_first_order), 0) AS new_customer_revenue
    FROM events
    GROUP BY date_day, channel, undated_ads
)
SELECT date_day || '|' || channel AS channel_day_id, *,
       clicks / nullif(impressions, 0) AS ctr,
       spend::DOUBLE / nullif(clicks, 0) AS cpc,
       platform_conversion_value::DOUBLE / nullif(spend, 0) AS platform_roas,
       revenue::DOUBLE / nullif(spend, 0) AS attributed_roas,
       spend::DOUBLE / nullif(new_customers, 0) AS cac
FROM summed
