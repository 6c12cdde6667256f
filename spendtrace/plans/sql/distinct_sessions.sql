-- Each session once, in UTC, with its channel.
SELECT DISTINCT session_id, visitor_id, customer_id, started_at AT TIME ZONE 'UTC' AS started_at,
       channel, utm_campaign, order_id
FROM web_sessions JOIN source_channels ON utm_source IS NOT DISTINCT FROM raw_source
