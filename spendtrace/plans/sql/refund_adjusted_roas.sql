-- amounts: spend, gross_revenue, refunded_revenue
WITH sales AS (
    SELECT * FROM dedupe_orders WHERE order_id NOT LIKE '%-R' AND order_date IS NOT NULL
),
entries AS (
    SELECT date_day AS day, channel, spend FROM dedupe_campaign_days
    UNION ALL BY NAME
    SELECT order_date AS day, channel, order_id AS sold, revenue AS gross FROM sales
    UNION ALL BY NAME
    SELECT coalesce(sales.order_date, refund.order_date) AS day,
           coalesce(sales.channel, refund.channel) AS channel, sales.order_id AS reversed,
           -refund.revenue AS refunded
    FROM dedupe_orders AS refund LEFT JOIN sales ON refund.order_id = sales.order_id || '-R'
    WHERE refund.order_id LIKE '%-R'
),
months AS (
    SELECT date_trunc('month', day)::DATE AS month, channel, coalesce(sum(spend), 0) AS spend,
           count(sold) AS sales, count(reversed) AS refunded_sales,
           coalesce(sum(gross), 0) AS gross_revenue, coalesce(sum(refunded), 0) AS refunded_revenue
    FROM entries
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *, refunded_sales / nullif(sales, 0) AS refund_rate,
       gross_revenue::DOUBLE / nullif(spend, 0) AS gross_roas,
       (gross_revenue - refunded_revenue)::DOUBLE / nullif(spend, 0) AS net_roas
FROM months
