SELECT date_trunc('hour', started_at) AS hour_start, channel, count(*) AS sessions,
       count(customer_id) AS signed_in, count(order_id) AS checkouts,
       count(order_id) / count(*) AS conversion_rate
FROM distinct_sessions
GROUP BY ALL
