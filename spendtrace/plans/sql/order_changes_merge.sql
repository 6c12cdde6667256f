-- amounts: revenue
WITH deciding AS (
    SELECT * FROM order_changes
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT * EXCLUDE (loaded_at, versions), 'kept' AS origin
FROM dedupe_orders ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT order_id, customer_id,
       if(order_date SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(order_date AS DATE), NULL),
       TRY_CAST(revenue AS DECIMAL(18, 6)), source, channel,
       if(order_id IN (SELECT order_id FROM dedupe_orders), 'updated', 'inserted')
FROM deciding JOIN source_channels ON utm_source IS NOT DISTINCT FROM raw_source
WHERE change_type <> 'delete'
