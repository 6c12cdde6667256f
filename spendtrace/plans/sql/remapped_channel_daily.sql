-- using remapped_orders as stage_orders
SELECT * FROM channel_daily
