-- amounts: spend, platform_conversions, platform_conversion_value, revenue, new_customer_revenue
SELECT * FROM channel_daily WHERE date_day IS NOT NULL
