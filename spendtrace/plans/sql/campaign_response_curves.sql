SELECT channel, campaign_id, count(*) AS days, avg(spend) AS mean_spend,
       regr_slope(ln(platform_conversion_value), ln(spend)) AS elasticity,
       regr_intercept(ln(platform_conversion_value), ln(spend)) AS intercept,
       elasticity * exp(intercept + elasticity * ln(mean_spend)) / mean_spend AS marginal_roas
FROM dedupe_campaign_days
WHERE spend > 0 AND platform_conversion_value > 0
GROUP BY channel, campaign_id
HAVING count(*) >= 14 AND count(DISTINCT spend) > 1
