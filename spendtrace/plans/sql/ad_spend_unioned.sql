-- amounts: spend, platform_conversions, platform_conversion_value
SELECT * EXCLUDE (loaded_at) FROM loaded_ads
