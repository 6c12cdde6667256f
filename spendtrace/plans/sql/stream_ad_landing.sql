-- amounts: spend, platform_conversions, platform_conversion_value
SELECT day::DATE AS date_day, source AS channel, campaign_id, campaign_name,
       if(source = 'meta', TRY_CAST(cost::DOUBLE AS DECIMAL(18, 6)),
          TRY_CAST(cost::BIGINT * 0.000001 AS DECIMAL(18, 6))) AS spend,
       impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       TRY_CAST(conversions::DOUBLE AS DECIMAL(18, 6)) AS platform_conversions,
       TRY_CAST(value::DOUBLE AS DECIMAL(18, 6)) AS platform_conversion_value,
       fetched_at, count(*) OVER campaign_day AS pulls
FROM landed_ad_records
WHERE reason IS NULL
WINDOW campaign_day AS (PARTITION BY source, day, campaign_id)
QUALIFY 1 = row_number() OVER (
    campaign_day ORDER BY fetched_at DESC, landing_id DESC, record_number DESC
)
