-- amounts: staging_revenue, mart_revenue
SELECT (SELECT sum(revenue) FROM stage_orders) AS staging_revenue,
       (SELECT sum(revenue) FROM channel_daily) AS mart_revenue
