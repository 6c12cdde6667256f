-- amounts: spend, revenue_before, revenue_after
-- using remapped_channel_daily as remapped_channel_daily
WITH sides AS (
    SELECT *, 0 AS is_after FROM channel_daily
    UNION ALL SELECT *, 1 FROM remapped_channel_daily
),
months AS (
    SELECT date_trunc('month', date_day)::DATE AS month, channel, sum(spend * is_after) AS spend,
           sum(orders * (1 - is_after))::BIGINT AS orders_before,
           sum(orders * is_after)::BIGINT AS orders_after,
           sum(revenue * (1 - is_after)) AS revenue_before,
           sum(revenue * is_after) AS revenue_after,
           sum(new_customers * (1 - is_after))::BIGINT AS new_customers_before,
           sum(new_customers * is_after)::BIGINT AS new_customers_after
    FROM sides
    WHERE date_day IS NOT NULL
    GROUP BY ALL
)
SELECT *, spend::DOUBLE / nullif(new_customers_before, 0) AS cac_before,
       spend::DOUBLE / nullif(new_customers_after, 0) AS cac_after,
       revenue_before::DOUBLE / nullif(spend, 0) AS roas_before,
       revenue_after::DOUBLE / nullif(spend, 0) AS roas_after
FROM months
