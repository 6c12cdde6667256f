SELECT landing_id AS batch_id, day AS segments_date, campaign_id, campaign_name,
       cost::BIGINT AS cost_micros, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       conversions::DOUBLE AS conversions, value::DOUBLE AS conversions_value
FROM landed_ad_records
WHERE source = 'google' AND reason IS NULL AND day BETWEEN '2025-01-01' AND '2025-12-31'
