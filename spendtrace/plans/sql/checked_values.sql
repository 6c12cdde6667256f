-- One row per model row and required column of it, with the value as text and the row's context.
WITH checked AS (
    SELECT 'stage_' || channel || '_ads' AS model, date_day AS row_day, channel,
           campaign_id AS record_id, spend AS amount,
           ['campaign_day_id', 'date_day', 'spend'] AS names,
           [campaign_day_id, date_day::VARCHAR, spend::VARCHAR] AS texts
    FROM ad_spend_unioned
    UNION ALL
    SELECT 'stage_orders', order_date, channel, order_id, revenue,
           ['order_id', 'customer_id'], [order_id, customer_id]
    FROM stage_orders
    UNION ALL
    SELECT 'channel_daily', date_day, channel, NULL, revenue, ['channel_day_id'], [channel_day_id]
    FROM channel_daily
    UNION ALL
    SELECT 'blended_daily', date_day, NULL, NULL, total_revenue, ['date_day'], [date_day::VARCHAR]
    FROM blended_daily
    UNION ALL
    SELECT 'cohort_ltv', cohort_month, acquisition_channel, NULL, revenue,
           ['cohort_key'], [cohort_key]
    FROM cohort_ltv
)
SELECT model, unnest(names) AS column_name, row_day, channel, record_id, amount,
       unnest(texts) AS value, names[1] AS key_column
FROM checked
