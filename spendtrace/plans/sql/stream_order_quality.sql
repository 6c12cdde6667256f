WITH loads AS (
    SELECT *, loaded_at::DATE AS load_day,
           row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS sighting
    FROM loaded_orders
)
SELECT load_day, count(*) AS loaded_rows,
       count(*) - count(order_id) AS missing_order_id,
       count(*) - count(customer_id) AS missing_customer_id,
       count(*) - count(order_date) AS missing_date,
       count(*) - count(revenue) AS missing_revenue,
       count(*) FILTER (channel = 'other') AS unmapped_source,
       count(*) FILTER (load_day - order_date > 1) AS late_rows,
       count(order_id) FILTER (sighting > 1) AS duplicate_rows
FROM loads
GROUP BY load_day
