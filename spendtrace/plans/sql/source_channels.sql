-- Every traffic source that occurs anywhere, cleaned, with its channel.
WITH sources AS (
    SELECT utm_source FROM shop_orders
    UNION SELECT utm_source FROM order_changes
    UNION SELECT utm_source FROM web_sessions
),
cleaned AS (
    SELECT utm_source AS raw_source,
           lower(regexp_replace(utm_source, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS source
    FROM sources
)
SELECT raw_source, source, coalesce(channel, 'other') AS channel
FROM cleaned LEFT JOIN known_sources ON coalesce(source, '') = known_source
