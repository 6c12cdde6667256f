-- Every raw ad row in the common shape, with its load stamp.
WITH raw AS (
    SELECT 'meta' AS channel, date_start AS day, campaign_id, campaign_name,
           TRY_CAST(spend AS DECIMAL(18, 6)) AS spend, impressions, clicks,
           purchases AS conversions, purchase_value AS value, _loaded_at
    FROM meta_ads_daily
    UNION ALL
    SELECT 'google', segments_date, campaign_id, campaign_name,
           TRY_CAST(cost_micros * 0.000001 AS DECIMAL(18, 6)), impressions, clicks,
           conversions, conversions_value, _loaded_at
    FROM google_ads_daily
),
dated AS (
    SELECT *, if(day SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(day AS DATE), NULL) AS date_day
    FROM raw
)
SELECT date_day || '|' || campaign_id AS campaign_day_id, date_day, channel, campaign_id,
       campaign_name, spend, impressions, clicks,
       TRY_CAST(conversions AS DECIMAL(18, 6)) AS platform_conversions,
       TRY_CAST(value AS DECIMAL(18, 6)) AS platform_conversion_value,
       _loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM dated
