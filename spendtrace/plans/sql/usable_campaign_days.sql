-- The current campaign-days that pass the staging checks.
SELECT date_day || '|' || campaign_id AS campaign_day_id, * EXCLUDE (loaded_at, versions)
FROM dedupe_campaign_days
WHERE spend IS NOT NULL
