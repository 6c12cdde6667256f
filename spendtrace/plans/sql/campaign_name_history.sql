WITH starts AS (
    SELECT * FROM dedupe_campaign_days
    WHERE campaign_name IS NOT NULL
    QUALIFY campaign_name IS DISTINCT FROM
        lag(campaign_name) OVER (PARTITION BY channel, campaign_id ORDER BY date_day)
)
SELECT channel, campaign_id, (row_number() OVER life)::INTEGER AS version, campaign_name,
       date_day AS valid_from, lead(date_day) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY channel, campaign_id ORDER BY date_day)
