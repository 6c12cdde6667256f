WITH RECURSIVE private AS (
    SELECT DISTINCT visitor_id, customer_id FROM web_sessions
    WHERE visitor_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY visitor_id) <= 10
),
links AS (
    SELECT DISTINCT a.customer_id AS member, b.customer_id AS other
    FROM private AS a JOIN private AS b USING (visitor_id)
),
customers AS (SELECT customer_id FROM shop_orders UNION SELECT customer_id FROM web_sessions),
reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (member)
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size
FROM reached
GROUP BY customer_id
