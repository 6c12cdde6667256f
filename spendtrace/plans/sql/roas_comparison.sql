SELECT channel, sum(platform_conversion_value)::DOUBLE / nullif(sum(spend), 0) AS platform_roas,
       sum(revenue)::DOUBLE / nullif(sum(spend), 0) AS attributed_roas
FROM channel_daily
GROUP BY channel
HAVING channel IN ('meta', 'google')
