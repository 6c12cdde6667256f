-- amounts: spend, conversions, conversion_value
WITH creatives AS (
    SELECT platform, campaign_id, creative_id, min(report_date) AS first_day,
           max(report_date) AS last_day, sum(spend) AS spend,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(conversions) AS conversions, sum(conversion_value) AS conversion_value
    FROM creative_days
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend::DOUBLE / nullif(conversions, 0) AS cpa,
       conversion_value::DOUBLE / nullif(spend, 0) AS platform_roas,
       spend::DOUBLE / nullif(sum(spend) OVER campaign, 0) AS spend_share,
       ctr / nullif(sum(clicks) OVER campaign / nullif(sum(impressions) OVER campaign, 0), 0)
           AS ctr_index
FROM creatives
WINDOW campaign AS (PARTITION BY platform, campaign_id)
