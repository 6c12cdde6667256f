-- The distinct rows of creative results, with exact amounts and 0 for a missing measure.
SELECT platform, campaign_id, creative_id, report_date,
       coalesce(TRY_CAST(spend AS DECIMAL(18, 6)), 0) AS spend,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(TRY_CAST(conversions AS DECIMAL(18, 6)), 0) AS conversions,
       coalesce(TRY_CAST(conversion_value AS DECIMAL(18, 6)), 0) AS conversion_value
FROM (SELECT DISTINCT * FROM ad_creatives_daily)
