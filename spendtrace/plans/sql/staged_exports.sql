-- Every accepted export record that has an order id, typed and mapped to a channel.
SELECT order_id, customer_id, order_date::DATE AS order_date,
       TRY_CAST(revenue AS DECIMAL(18, 6)) AS revenue, utm_source,
       coalesce(channel, 'other') AS channel, exported_at, file_id, record_number
FROM export_records
LEFT JOIN known_sources
    ON known_source = lower(regexp_replace(coalesce(utm_source, ''), '^\p{Zs}+|\p{Zs}+$', '', 'g'))
WHERE reason IS NULL AND order_id IS NOT NULL
