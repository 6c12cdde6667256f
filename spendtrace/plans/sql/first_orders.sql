-- amounts: revenue
SELECT customer_id, order_date, order_id, channel, revenue FROM customer_orders WHERE is_first_order
