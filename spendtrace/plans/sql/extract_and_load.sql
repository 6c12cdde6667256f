-- amounts: amount
WITH stored (table_name, day, amount) AS (
    SELECT 'meta_ads_daily', date_start, spend::DECIMAL(38, 6) FROM meta_insights_extract
    UNION ALL SELECT 'google_ads_daily', segments_date, cost_micros * 0.000001
        FROM google_ads_extract
    UNION ALL SELECT 'orders', order_date, revenue::DECIMAL(38, 6) FROM orders_csv_extract
),
names AS (SELECT unnest(['meta_ads_daily', 'google_ads_daily', 'orders']) AS table_name)
SELECT names.table_name, count(stored.table_name) AS row_count, min(day)::DATE AS first_day,
       max(day)::DATE AS last_day, coalesce(sum(amount), 0) AS amount,
       least(row_count, 1) AS load_stamps
FROM names LEFT JOIN stored USING (table_name)
GROUP BY names.table_name
