-- The current orders that have a customer and a date.
SELECT * EXCLUDE (loaded_at, versions)
FROM dedupe_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
