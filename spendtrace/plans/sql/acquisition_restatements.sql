WITH sides AS (
    SELECT 'old' AS side, * FROM dedupe_orders
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM order_changes_merge
),
firsts AS (
    SELECT * FROM sides
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY side, customer_id ORDER BY order_date, order_id)
),
compared AS (
    SELECT customer_id,
           min(order_date) FILTER (side = 'old') AS old_first_date,
           min(channel) FILTER (side = 'old') AS old_channel,
           min(order_date) FILTER (side = 'new') AS new_first_date,
           min(channel) FILTER (side = 'new') AS new_channel
    FROM firsts
    GROUP BY customer_id
)
SELECT *, CASE WHEN old_first_date IS NULL THEN 'gained' WHEN new_first_date IS NULL THEN 'lost'
               WHEN old_channel <> new_channel THEN 'rechanneled' ELSE 'redated' END AS kind
FROM compared
WHERE (old_first_date, old_channel) IS DISTINCT FROM (new_first_date, new_channel)
