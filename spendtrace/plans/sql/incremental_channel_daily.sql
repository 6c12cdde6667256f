-- amounts: spend, platform_conversions, platform_conversion_value, revenue, new_customer_revenue
-- using ad_restatement_upsert as ad_spend_unioned
-- using order_changes_merge as stage_orders
SELECT * FROM channel_daily WHERE date_day IS NOT NULL
