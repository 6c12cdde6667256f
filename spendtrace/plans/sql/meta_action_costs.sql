-- amounts: action_count, action_value, spend
WITH kept AS (
    SELECT * FROM landed_ad_records
    WHERE source = 'meta' AND reason IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, campaign_id ORDER BY fetched_at DESC, landing_id DESC, record_number DESC
    )
),
lists AS (
    SELECT campaign_id, day, unnest([true, false]) AS counts,
           unnest([actions, action_values]) AS list
    FROM kept
),
entries AS (SELECT *, unnest(list) AS entry, generate_subscripts(list, 1) AS place FROM lists),
firsts AS (
    SELECT campaign_id, counts, entry ->> 'action_type' AS action_type,
           TRY_CAST(entry ->> 'value' AS DECIMAL(38, 6)) AS value
    FROM entries
    QUALIFY 1 = row_number() OVER (
        PARTITION BY campaign_id, day, counts, action_type ORDER BY place
    )
),
spends AS (SELECT campaign_id, sum(cost::DECIMAL(38, 6)) AS spend FROM kept GROUP BY campaign_id)
SELECT campaign_id, action_type, coalesce(sum(value) FILTER (counts), 0) AS action_count,
       coalesce(sum(value) FILTER (NOT counts), 0) AS action_value, spend,
       spend::DOUBLE / nullif(action_count, 0) AS cost_per_action
FROM firsts JOIN spends USING (campaign_id)
WHERE action_type IS NOT NULL
GROUP BY campaign_id, action_type, spend
