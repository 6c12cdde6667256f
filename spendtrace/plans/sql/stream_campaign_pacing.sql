-- amounts: spend, platform_conversion_value
WITH spread AS (
    SELECT *, date_day + unnest(range(7))::INTEGER AS window_end
    FROM ad_spend_unioned
    WHERE campaign_day_id IS NOT NULL
),
summed AS (
    SELECT channel, campaign_id, window_end, count(*) AS ad_rows, coalesce(sum(spend), 0) AS spend,
           coalesce(sum(platform_conversion_value), 0) AS platform_conversion_value
    FROM spread
    GROUP BY ALL
)
SELECT *, platform_conversion_value::DOUBLE / nullif(spend, 0) AS platform_roas FROM summed
