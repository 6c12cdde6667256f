WITH models (model, materialization, upstream, size) AS (
    SELECT 'stage_meta_ads', 'view', [], count(*) FROM stage_meta_ads
    UNION ALL SELECT 'stage_google_ads', 'view', [], count(*) FROM stage_google_ads
    UNION ALL SELECT 'stage_orders', 'view', [], count(*) FROM stage_orders
    UNION ALL SELECT 'ad_spend_unioned', 'view', ['stage_meta_ads', 'stage_google_ads'], count(*)
        FROM ad_spend_unioned
    UNION ALL SELECT 'customer_orders', 'view', ['stage_orders'], count(*) FROM customer_orders
    UNION ALL SELECT 'cohort_ltv', 'table', ['stage_orders'], count(*) FROM cohort_ltv
    UNION ALL SELECT 'channel_daily', 'table',
        ['stage_meta_ads', 'stage_google_ads', 'stage_orders'], count(*) FROM channel_daily
    UNION ALL SELECT 'blended_daily', 'table',
        ['stage_meta_ads', 'stage_google_ads', 'stage_orders', 'channel_daily'], count(*)
        FROM blended_daily
),
failed AS (SELECT model AS name FROM quality_suite WHERE NOT passed),
judged AS (
    SELECT *, EXISTS (SELECT * FROM failed WHERE list_contains(upstream, name)) AS skipped,
           (SELECT count(*) FROM failed WHERE name = model)::INTEGER AS failures
    FROM models
)
SELECT model, materialization,
       CASE WHEN skipped THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, size) AS row_count, if(skipped, NULL, failures) AS failed_checks
FROM judged
