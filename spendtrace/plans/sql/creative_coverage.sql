-- amounts: campaign_spend, creative_spend, unexplained_spend
WITH creatives AS (
    SELECT date_trunc('month', report_date)::DATE AS month, platform AS channel, campaign_id,
           count(*) AS creative_rows, sum(spend) AS creative_spend
    FROM creative_days
    GROUP BY ALL
),
campaigns AS (
    SELECT date_trunc('month', date_day)::DATE AS month, channel, campaign_id, sum(spend) AS spend
    FROM dedupe_campaign_days
    GROUP BY ALL
)
SELECT month, channel, campaign_id, creative_rows, coalesce(spend, 0) AS campaign_spend,
       creative_spend, campaign_spend - creative_spend AS unexplained_spend,
       creative_spend::DOUBLE / nullif(campaign_spend, 0) AS coverage
FROM creatives LEFT JOIN campaigns USING (month, channel, campaign_id)
