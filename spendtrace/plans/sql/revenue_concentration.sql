-- amounts: revenue
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) - 1 AS place,
           (1 + 10 * place // count(*) OVER ())::INTEGER AS decile
    FROM customer_lifetime
),
cells AS (
    SELECT decile, acquisition_channel, count(*) AS customers, sum(revenue) AS revenue
    FROM ranked
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY decile) AS decile_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM cells
