-- The newest exported record of each order, among those with a customer and a date.
SELECT * FROM staged_exports
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY exported_at DESC, file_id DESC, record_number DESC
)
