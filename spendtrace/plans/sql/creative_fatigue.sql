-- amounts: spend
WITH aged AS (
    SELECT *, min(report_date) OVER (PARTITION BY platform, campaign_id, creative_id) AS launch
    FROM creative_days
),
ages AS (
    SELECT platform, ((report_date - launch) // 7)::INTEGER AS age_weeks,
           count(DISTINCT (campaign_id, creative_id)) AS creatives,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(spend) AS spend, sum(clicks) / nullif(sum(impressions), 0) AS ctr,
           sum(conversion_value)::DOUBLE / nullif(sum(spend), 0) AS platform_roas
    FROM aged
    GROUP BY platform, age_weeks
)
SELECT ages.*, ages.ctr / nullif(launch.ctr, 0) AS ctr_vs_launch
FROM ages JOIN ages AS launch ON launch.platform = ages.platform AND launch.age_weeks = 0
