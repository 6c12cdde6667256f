-- amounts: spend, platform_conversions, platform_conversion_value
WITH named AS (
    SELECT * REPLACE (
        arg_max(campaign_name, date_day) OVER (PARTITION BY channel, campaign_id) AS campaign_name
    )
    FROM dedupe_campaign_days
),
months AS (
    SELECT date_trunc('month', date_day)::DATE AS month, channel, campaign_id, campaign_name,
           coalesce(sum(spend), 0) AS spend,
           coalesce(sum(COLUMNS('^(impressions|clicks)$')), 0)::BIGINT AS '\0',
           coalesce(sum(COLUMNS('^platform_.*')), 0) AS '\0',
           count(*) FILTER (spend > 0) AS active_days
    FROM named
    GROUP BY month, channel, campaign_id, campaign_name
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend::DOUBLE / nullif(clicks, 0) AS cpc,
       spend::DOUBLE / nullif(platform_conversions, 0) AS cpa,
       platform_conversion_value::DOUBLE / nullif(spend, 0) AS platform_roas,
       spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY month, channel), 0) AS spend_share
FROM months
