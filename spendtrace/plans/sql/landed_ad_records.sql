-- Every record of both platforms' readable payloads, as text, with the reason to refuse it.
WITH meta AS (
    SELECT page_id, fetched_at, generate_subscripts(records, 1) AS number, unnest(records) AS r
    FROM meta_pages
    WHERE readable
),
meta_lists AS (
    SELECT *, json_extract(r, '$.actions[*]') AS actions,
           json_extract(r, '$.action_values[*]') AS action_values
    FROM meta
),
google AS (
    SELECT batch_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           generate_subscripts(results, 1) AS number, unnest(results) AS r
    FROM google_ads_batches
),
texts AS (
    SELECT 'meta' AS source, page_id AS landing_id, fetched_at, number::INTEGER AS record_number,
           r ->> 'date_start' AS day, r ->> 'campaign_id' AS campaign_id,
           r ->> 'campaign_name' AS campaign_name, r ->> 'spend' AS cost,
           r ->> 'impressions' AS impressions, r ->> 'clicks' AS clicks,
           [a ->> 'value' FOR a IN actions IF (a ->> 'action_type') = 'purchase'][1] AS conversions,
           [a ->> 'value' FOR a IN action_values IF (a ->> 'action_type') = 'purchase'][1] AS value,
           actions, action_values
    FROM meta_lists
    UNION ALL
    SELECT 'google', batch_id, fetched_at, number::INTEGER, r.segments.date, r.campaign.id,
           r.campaign.name, r.metrics.cost_micros, r.metrics.impressions, r.metrics.clicks,
           r.metrics.conversions, r.metrics.conversions_value, NULL, NULL
    FROM google
)
SELECT * EXCLUDE (cost, impressions, clicks, conversions, value),
       coalesce(COLUMNS('^(cost|impressions|clicks|conversions|value)$'), '0') AS '\0',
       CASE
           WHEN campaign_id IS NULL THEN 'missing_campaign'
           WHEN TRY_CAST(day AS DATE) IS NULL OR day NOT SIMILAR TO '\d{4}-\d\d-\d\d'
               THEN 'bad_date'
           WHEN len([n FOR n IN [texts.impressions, texts.clicks,
                                 if(source = 'google', texts.cost, NULL)]
                     IF n NOT SIMILAR TO '\s*[+-]?\d+\s*']) > 0
             OR len([n FOR n IN [texts.cost, texts.conversions, texts.value]
                     IF n IS NOT NULL AND isfinite(TRY_CAST(n AS DOUBLE)) IS NOT true]) > 0
               THEN 'bad_number'
       END AS reason
FROM texts
