WITH steps AS (
    SELECT * FROM journey_sessions
    QUALIFY channel IS DISTINCT FROM
        lag(channel) OVER (PARTITION BY visitor_id, journey_number ORDER BY place)
),
routes AS (
    SELECT visitor_id, journey_number, string_agg(channel, '>' ORDER BY place) AS path
    FROM steps
    GROUP BY ALL
),
paths AS (
    SELECT path, count(*) AS journeys, count(order_id) AS conversions,
           conversions / journeys AS conversion_rate,
           sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (order_id IS NOT NULL)
               / conversions / 3600e6 AS mean_hours
    FROM routes JOIN visitor_journeys USING (visitor_id, journey_number)
    GROUP BY path
)
SELECT (row_number() OVER (ORDER BY conversions DESC, path))::INTEGER AS place, *
FROM paths
WHERE conversions > 0
QUALIFY place <= 100
