-- amounts: spend, baseline
WITH histories AS (
    SELECT today.date_day, channel, campaign_id, today.spend,
           median(earlier.spend::DECIMAL(20, 7)) AS baseline, count(earlier.spend) AS history_days
    FROM dedupe_campaign_days AS today
    JOIN dedupe_campaign_days AS earlier USING (channel, campaign_id)
    WHERE today.date_day - earlier.date_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, if(spend > baseline, 'spike', 'drop') AS direction
FROM histories
WHERE history_days >= 7 AND baseline > 0 AND (spend > 3 * baseline OR 3 * spend < baseline)
