-- amounts: spend, platform_conversions, platform_conversion_value
WITH both_sides AS (
    SELECT *, false AS backfilled FROM ad_spend_unioned
    UNION ALL
    SELECT date_day || '|' || campaign_id, * EXCLUDE (fetched_at, pulls), true
    FROM stream_ad_landing
)
SELECT * FROM both_sides
WHERE backfilled = coalesce(date_day BETWEEN DATE '2025-10-15' AND DATE '2025-12-31', false)
