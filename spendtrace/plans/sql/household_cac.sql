-- amounts: spend
WITH entries AS (
    SELECT date_day AS day, channel, spend AS cost FROM ad_spend_unioned WHERE date_day IS NOT NULL
    UNION ALL BY NAME
    SELECT order_date AS day, channel,
           row_number() OVER (PARTITION BY household_id ORDER BY order_date, customer_id) AS arrival
    FROM customer_orders JOIN customer_households USING (customer_id)
    WHERE is_first_order AND order_date IS NOT NULL
)
SELECT date_trunc('month', day)::DATE AS month, channel, coalesce(sum(cost), 0) AS spend,
       count(arrival) AS new_customers, count(*) FILTER (arrival = 1) AS new_households,
       spend::DOUBLE / nullif(new_customers, 0) AS cac,
       spend::DOUBLE / nullif(new_households, 0) AS household_cac
FROM entries
GROUP BY month, channel
