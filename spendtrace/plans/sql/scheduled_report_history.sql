-- amounts: spend, revenue
WITH loads AS (
    SELECT loaded_at::DATE AS run_day, date_day AS day, spend AS cost, 0 AS income FROM loaded_ads
    UNION ALL
    SELECT loaded_at::DATE, order_date, 0, revenue FROM loaded_orders
),
dated AS (SELECT *, date_trunc('month', day)::DATE AS month FROM loads WHERE day IS NOT NULL)
SELECT run_day, month, coalesce(sum(sum(cost)) OVER so_far, 0) AS spend,
       coalesce(sum(sum(income)) OVER so_far, 0) AS revenue,
       revenue::DOUBLE / nullif(spend, 0) AS mer,
       count(*) AS new_rows, count(*) FILTER (run_day - day > 1) AS late_rows
FROM dated
GROUP BY run_day, month
WINDOW so_far AS (PARTITION BY month ORDER BY run_day)
