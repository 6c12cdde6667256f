WITH keys (model, key_column) AS (
    VALUES ('stage_meta_ads', 'campaign_day_id'), ('stage_google_ads', 'campaign_day_id'),
           ('stage_orders', 'order_id'), ('channel_daily', 'channel_day_id'),
           ('blended_daily', 'date_day'), ('cohort_ltv', 'cohort_key')
),
checks (model, check_name, column_name) AS (
    SELECT model, unnest(['unique', 'not_null']), key_column FROM keys
    UNION ALL
    SELECT model, 'not_null', unnest(['date_day', 'spend']) FROM keys WHERE model LIKE '%_ads'
    UNION ALL
    VALUES ('stage_orders', 'not_null', 'customer_id'),
           ('stage_orders', 'accepted_values', 'channel'),
           ('channel_daily', 'accepted_values', 'channel'),
           ('channel_daily', 'non_negative', 'spend'),
           ('channel_daily', 'reconciles', 'revenue'),
           ('cohort_ltv', 'non_decreasing', 'cumulative_ltv_per_customer')
),
violations (model, check_name, column_name) AS (
    SELECT model, 'unique', column_name FROM check_unique
    UNION ALL SELECT model, 'not_null', column_name FROM check_not_null
    UNION ALL SELECT model, 'accepted_values', 'channel' FROM checked_values
        WHERE channel NOT IN (SELECT channel FROM every_channel) GROUP BY model, channel
    UNION ALL SELECT 'channel_daily', 'non_negative', 'spend' FROM check_non_negative_spend
    UNION ALL SELECT 'channel_daily', 'reconciles', 'revenue' FROM check_revenue_reconciles
        WHERE NOT passed
    UNION ALL SELECT 'cohort_ltv', 'non_decreasing', 'cumulative_ltv_per_customer'
        FROM check_ltv_non_decreasing
)
SELECT checks.*, count(violations.model) AS failures, count(violations.model) = 0 AS passed
FROM checks LEFT JOIN violations USING (model, check_name, column_name)
GROUP BY ALL
