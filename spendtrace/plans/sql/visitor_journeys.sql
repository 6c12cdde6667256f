SELECT visitor_id, journey_number, min(started_at) AS started_at, ended_at, sessions,
       arg_min(channel, place) AS first_channel, arg_max(channel, place) AS last_channel,
       max(order_id) AS order_id
FROM journey_sessions
GROUP BY ALL
