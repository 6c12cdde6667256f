SELECT raw_source, source AS utm_source, channel, count(*) AS orders
FROM shop_orders JOIN source_channels ON shop_orders.utm_source IS NOT DISTINCT FROM raw_source
GROUP BY ALL
