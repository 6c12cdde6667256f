-- The newest landed record of each campaign-day of the reporting year.
SELECT * FROM stream_ad_landing WHERE year(date_day) = 2025
