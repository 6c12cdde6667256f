-- amounts: spend, revenue
WITH events AS (
    SELECT date_day AS day, channel, spend FROM ad_spend_unioned
    UNION ALL BY NAME
    SELECT order_date AS day, channel, revenue, customer_id, is_first_order FROM customer_orders
),
by_grain AS (
    SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain
    FROM events
    WHERE day IS NOT NULL
),
by_scope AS (SELECT * REPLACE (unnest([channel, 'all']) AS channel) FROM by_grain),
periods AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, channel,
           coalesce(sum(spend), 0) AS spend, coalesce(sum(revenue), 0) AS revenue,
           count(is_first_order) AS orders, count(*) FILTER (is_first_order) AS new_customers,
           count(DISTINCT customer_id) AS customers
    FROM by_scope
    GROUP BY ALL
)
SELECT p.*, p.revenue::DOUBLE / nullif(p.spend, 0) AS roas,
       p.spend::DOUBLE / nullif(p.new_customers, 0) AS cac,
       p.revenue::DOUBLE / nullif(earlier.revenue, 0) - 1 AS revenue_growth
FROM periods AS p
LEFT JOIN periods AS earlier
    ON earlier.grain = p.grain AND earlier.channel = p.channel
    AND earlier.period_start = date_trunc(p.grain, p.period_start - 1)
