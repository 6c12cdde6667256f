WITH seen AS (
    SELECT 'stage_orders' AS model, channel FROM stage_orders
    UNION ALL SELECT 'channel_daily', channel FROM channel_daily
)
SELECT model, channel, count(*) AS occurrences,
       channel IN (SELECT channel FROM every_channel) AS accepted
FROM seen
GROUP BY model, channel
