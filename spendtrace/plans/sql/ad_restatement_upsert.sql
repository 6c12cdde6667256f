-- amounts: spend, platform_conversions, platform_conversion_value
WITH rivals AS (
    SELECT * EXCLUDE (loaded_at, versions), loaded_at AS as_of, false AS pulled
    FROM dedupe_campaign_days
    UNION ALL
    SELECT * EXCLUDE (pulls), true FROM stream_ad_landing
)
SELECT * EXCLUDE (pulled),
       CASE WHEN NOT pulled THEN 'kept' WHEN count(*) OVER campaign_day = 2 THEN 'updated'
            ELSE 'inserted' END AS origin
FROM rivals
WINDOW campaign_day AS (PARTITION BY date_day, channel, campaign_id)
QUALIFY 1 = row_number() OVER (campaign_day ORDER BY as_of DESC, pulled DESC)
