-- amounts: revenue
SELECT * EXCLUDE (loaded_at) FROM loaded_orders
