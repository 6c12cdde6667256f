-- amounts: spend
SELECT channel_day_id, date_day, channel, spend FROM channel_daily WHERE spend < 0
