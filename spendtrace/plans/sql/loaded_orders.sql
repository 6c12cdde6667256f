-- Every raw order row, typed and mapped to a channel, with its load stamp.
SELECT order_id, customer_id,
       if(order_date SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(order_date AS DATE), NULL)
           AS order_date,
       TRY_CAST(revenue AS DECIMAL(18, 6)) AS revenue, source AS utm_source, channel,
       _loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM shop_orders JOIN source_channels ON shop_orders.utm_source IS NOT DISTINCT FROM raw_source
