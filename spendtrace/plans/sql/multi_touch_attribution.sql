WITH chosen AS (
    SELECT order_id, visitor_id, journey_number FROM visitor_journeys
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY ended_at, visitor_id, journey_number
    )
),
touches AS (
    SELECT o.order_id, coalesce(revenue, 0) AS revenue, coalesce(s.channel, 'untracked') AS channel,
           coalesce(place, 1) AS place, coalesce(sessions, 1) AS n,
           coalesce(pow(0.5, (epoch(ended_at) - epoch(started_at)) / 86400 / 7), 1) AS weight
    FROM dedupe_orders AS o
    LEFT JOIN chosen USING (order_id)
    LEFT JOIN journey_sessions AS s USING (visitor_id, journey_number)
),
credits AS (
    SELECT channel, revenue,
           [(place = 1)::DOUBLE, (place = n)::DOUBLE, 1 / n,
            CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2 / (n - 2) END,
            weight / sum(weight) OVER (PARTITION BY order_id)] AS shares
    FROM touches
    UNION ALL
    SELECT channel, 0, [0, 0, 0, 0, 0]
    FROM (SELECT channel FROM every_channel UNION SELECT 'untracked')
),
by_model AS (
    SELECT *, unnest(['first', 'last', 'linear', 'position', 'decay']) AS model,
           unnest(shares) AS share
    FROM credits
)
SELECT model, channel, fsum(share) AS orders, fsum(share * revenue) AS revenue
FROM by_model
GROUP BY ALL
