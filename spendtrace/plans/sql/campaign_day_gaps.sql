SELECT channel, campaign_id,
       lag(date_day) OVER (PARTITION BY channel, campaign_id ORDER BY date_day) + 1 AS gap_start,
       date_day - 1 AS gap_end, (date_day - gap_start)::INTEGER AS missing_days
FROM dedupe_campaign_days
QUALIFY missing_days > 0
