SELECT landing_id AS page_id, day AS date_start, campaign_id, campaign_name, cost::DOUBLE AS spend,
       impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       conversions::DOUBLE AS purchases, value::DOUBLE AS purchase_value
FROM landed_ad_records
WHERE source = 'meta' AND reason IS NULL AND day BETWEEN '2025-01-01' AND '2025-12-31'
