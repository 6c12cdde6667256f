-- amounts: spend, net_value
WITH sides AS (
    SELECT *, platform_conversion_value - spend AS net_value, unnest(['best', 'worst']) AS side
    FROM campaign_monthly
    WHERE spend > 0
)
SELECT month, channel, side, (row_number() OVER ranking)::INTEGER AS place, campaign_id,
       campaign_name, spend, platform_roas, net_value
FROM sides
WINDOW ranking AS (
    PARTITION BY month, channel, side ORDER BY if(side = 'best', -net_value, net_value), campaign_id
)
QUALIFY place <= 10
