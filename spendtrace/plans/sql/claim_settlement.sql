-- amounts: first_spend, final_spend, first_claimed_value, final_claimed_value
WITH loads AS (
    SELECT *,
           [spend, platform_conversions, platform_conversion_value, impressions, clicks] AS figures
    FROM loaded_ads
    WHERE date_day IS NOT NULL AND campaign_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date_day, channel, campaign_id, loaded_at
        ORDER BY spend DESC, platform_conversions DESC, platform_conversion_value DESC,
                 impressions DESC, clicks DESC
    )
),
changes AS (
    SELECT * FROM loads
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY date_day, channel, campaign_id ORDER BY loaded_at)
),
histories AS (
    SELECT channel, (max(loaded_at)::DATE - date_day)::INTEGER AS settled_after_days,
           list(spend ORDER BY loaded_at) AS spends,
           list(platform_conversion_value ORDER BY loaded_at) AS claims
    FROM changes
    GROUP BY date_day, channel, campaign_id
),
delays AS (
    SELECT channel, settled_after_days, count(*) AS campaign_days,
           count(*) FILTER (len(spends) > 1) AS restated_days,
           coalesce(sum(spends[1]), 0) AS first_spend, coalesce(sum(spends[-1]), 0) AS final_spend,
           coalesce(sum(claims[1]), 0) AS first_claimed_value,
           coalesce(sum(claims[-1]), 0) AS final_claimed_value
    FROM histories
    GROUP BY ALL
)
SELECT *, sum(campaign_days) OVER (PARTITION BY channel ORDER BY settled_after_days)
          / sum(campaign_days) OVER (PARTITION BY channel) AS settled_share
FROM delays
