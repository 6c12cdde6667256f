-- amounts: revenue
SELECT o.order_id, order_date, revenue, o.channel AS order_channel, session_id,
       s.channel AS touch_channel, utm_campaign AS touch_campaign,
       (order_date - started_at::DATE)::INTEGER AS days_before
FROM dedupe_orders AS o
LEFT JOIN (SELECT * FROM distinct_sessions WHERE channel IN ('meta', 'google')) AS s
    ON s.customer_id = o.customer_id AND order_date - started_at::DATE BETWEEN 0 AND 30
QUALIFY 1 = row_number() OVER (PARTITION BY o.order_id ORDER BY started_at DESC, session_id DESC)
