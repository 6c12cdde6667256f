WITH published (model, cells) AS (
    SELECT 'stage_meta_ads', to_json(r) FROM stage_meta_ads AS r
    UNION ALL SELECT 'stage_google_ads', to_json(r) FROM stage_google_ads AS r
    UNION ALL SELECT 'stage_orders', to_json(r) FROM stage_orders AS r
    UNION ALL SELECT 'ad_spend_unioned', to_json(r) FROM ad_spend_unioned AS r
    UNION ALL SELECT 'customer_orders', to_json(r) FROM customer_orders AS r
    UNION ALL SELECT 'channel_daily', to_json(r) FROM channel_daily AS r
    UNION ALL SELECT 'blended_daily', to_json(r) FROM blended_daily AS r
    UNION ALL SELECT 'cohort_ltv', to_json(r) FROM cohort_ltv AS r
),
layouts (models, materialization, names) AS (VALUES
    (['stage_meta_ads', 'stage_google_ads', 'ad_spend_unioned'], 'view',
     'campaign_day_id date_day channel campaign_id campaign_name spend impressions clicks
      platform_conversions platform_conversion_value'),
    (['stage_orders'], 'view', 'order_id customer_id order_date revenue utm_source channel'),
    (['customer_orders'], 'view',
     'order_id customer_id order_date revenue channel order_number first_order_date
      acquisition_channel is_first_order cohort_month months_since_first_order'),
    (['channel_daily'], 'table',
     'channel_day_id date_day channel spend impressions clicks platform_conversions
      platform_conversion_value orders revenue new_customers new_customer_revenue ctr cpc
      platform_roas attributed_roas cac'),
    (['blended_daily'], 'table',
     'date_day total_spend total_revenue total_orders new_customers paid_new_customers mer
      blended_cac'),
    (['cohort_ltv'], 'table',
     'cohort_key cohort_month acquisition_channel months_since_first_order cohort_size
      active_customers revenue cumulative_revenue retention_rate cumulative_ltv_per_customer')
),
entries AS (
    SELECT model, column_name, materialization, position::INTEGER AS position,
           column_name SIMILAR TO 'date_day|.*_date|cohort_month' AS is_date,
           column_name SIMILAR TO '.*(spend|revenue|roas|cac|rate|ltv).*|platform_.*|ctr|cpc|mer'
               AS is_measure
    FROM layouts, unnest(models) AS m (model),
         unnest(regexp_split_to_array(names, '\s+')) WITH ORDINALITY AS n (column_name, position)
),
listed AS (SELECT *, cells ->> column_name AS cell FROM entries LEFT JOIN published USING (model))
SELECT model, column_name, materialization, position, count(cells) AS row_count,
       count(cells) - count(cell) AS null_rows,
       if(is_measure, NULL, count(DISTINCT cell)) AS distinct_values,
       min(if(is_date, cell, NULL)::DATE) AS first_day,
       max(if(is_date, cell, NULL)::DATE) AS last_day
FROM listed
GROUP BY model, column_name, materialization, position, is_measure
