-- amounts: spend, platform_conversions, platform_conversion_value
SELECT * FROM ad_spend_unioned WHERE channel = 'google'
