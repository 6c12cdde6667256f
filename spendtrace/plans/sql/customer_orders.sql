-- amounts: revenue
SELECT * EXCLUDE (utm_source),
       (row_number() OVER history)::INTEGER AS order_number,
       first(order_date) OVER history AS first_order_date,
       first(channel) OVER history AS acquisition_channel,
       order_number = 1 AS is_first_order,
       date_trunc('month', first_order_date)::DATE AS cohort_month,
       date_diff('month', first_order_date, order_date)::INTEGER AS months_since_first_order
FROM stage_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id, channel, revenue)
