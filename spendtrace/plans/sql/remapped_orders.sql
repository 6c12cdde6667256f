-- The staged orders, with each unmapped source given the channel of its latest review.
WITH verdicts AS (
    SELECT lower(regexp_replace(utm_source, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS reviewed,
           last(channel ORDER BY reviewed_at, review_id) AS verdict
    FROM source_reviews
    WHERE channel IN ('meta', 'google', 'email', 'organic', 'other')
    GROUP BY reviewed
)
SELECT order_id, customer_id, order_date, revenue, utm_source, coalesce(verdict, channel) AS channel
FROM loaded_orders LEFT JOIN verdicts ON utm_source = reviewed AND channel = 'other'
