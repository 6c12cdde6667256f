-- amounts: spend, platform_conversions, platform_conversion_value
SELECT * EXCLUDE (campaign_day_id),
       count(*) OVER (PARTITION BY channel, campaign_day_id) AS versions
FROM loaded_ads
WHERE campaign_day_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY channel, campaign_day_id
    ORDER BY loaded_at DESC, spend DESC NULLS LAST, platform_conversions DESC NULLS LAST,
             platform_conversion_value DESC NULLS LAST, impressions DESC NULLS LAST,
             clicks DESC NULLS LAST, campaign_name DESC NULLS LAST
)
