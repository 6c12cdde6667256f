-- amounts: spend, platform_conversions, platform_conversion_value, revenue, new_customer_revenue
-- using newest_landed_ads as ad_spend_unioned
-- using newest_complete_exports as stage_orders
SELECT * FROM channel_daily
