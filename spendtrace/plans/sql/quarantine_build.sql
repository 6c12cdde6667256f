-- using usable_campaign_days as ad_spend_unioned
-- using usable_orders as stage_orders
WITH raw (model, raw_rows) AS (
    SELECT 'stage_meta_ads', count(*) FROM meta_ads_daily
    UNION ALL SELECT 'stage_google_ads', count(*) FROM google_ads_daily
    UNION ALL SELECT 'stage_orders', count(*) FROM shop_orders
)
SELECT * EXCLUDE (raw_rows), coalesce(raw_rows - row_count, 0) AS quarantined_rows
FROM warehouse_build LEFT JOIN raw USING (model)
