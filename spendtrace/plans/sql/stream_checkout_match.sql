SELECT session_id, s.order_id, started_at, count(loaded_at) AS matched_rows,
       min(loaded_at) AS first_loaded_at, if(count(loaded_at) > 0, 'matched', 'missing') AS status
FROM distinct_sessions AS s
LEFT JOIN loaded_orders AS o
    ON s.order_id = o.order_id AND loaded_at BETWEEN started_at AND started_at + INTERVAL 72 HOURS
WHERE s.order_id IS NOT NULL
GROUP BY ALL
