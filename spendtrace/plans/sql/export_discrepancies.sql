-- amounts: exported_revenue, loaded_revenue
WITH exported AS (
    SELECT * FROM staged_exports
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY exported_at DESC, file_id DESC, record_number DESC
    )
)
SELECT order_id, file_id, 'differs' AS finding,
       concat_ws(',',
                 if(exported.customer_id IS DISTINCT FROM loaded.customer_id, 'customer_id', NULL),
                 if(exported.order_date IS DISTINCT FROM loaded.order_date, 'order_date', NULL),
                 if(exported.revenue IS DISTINCT FROM loaded.revenue, 'revenue', NULL),
                 if(exported.channel <> loaded.channel, 'channel', NULL)) AS differing_columns,
       exported.revenue AS exported_revenue, loaded.revenue AS loaded_revenue
FROM exported JOIN dedupe_orders AS loaded USING (order_id)
WHERE differing_columns <> ''
UNION ALL
SELECT order_id, file_id, 'not_loaded', NULL, revenue, NULL
FROM exported ANTI JOIN dedupe_orders USING (order_id)
