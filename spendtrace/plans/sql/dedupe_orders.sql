-- amounts: revenue
SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM loaded_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, revenue DESC NULLS LAST, order_date DESC NULLS LAST,
             customer_id DESC NULLS LAST, utm_source DESC NULLS LAST
)
