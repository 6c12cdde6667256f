WITH outcomes AS (
    SELECT member_id, platform, start_date, end_date, held_out, count(order_id) AS orders,
           coalesce(sum(revenue), 0)::DOUBLE AS spent
    FROM (SELECT DISTINCT * FROM holdout_members) AS members
    LEFT JOIN dedupe_orders AS sales
        ON members.customer_id = sales.customer_id AND revenue > 0
        AND order_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
tests AS (
    SELECT platform, start_date, end_date,
           count(*) FILTER (NOT held_out) AS exposed_members,
           sum(if(held_out, 0, orders))::BIGINT AS exposed_orders,
           count(*) FILTER (held_out) AS holdout_members,
           sum(if(held_out, orders, 0))::BIGINT AS holdout_orders,
           avg(orders) FILTER (NOT held_out) - avg(orders) FILTER (held_out) AS incremental_orders,
           sqrt(var_samp(orders) FILTER (NOT held_out) / exposed_members
                + var_samp(orders) FILTER (held_out) / holdout_members) AS orders_error,
           avg(spent) FILTER (NOT held_out) - avg(spent) FILTER (held_out) AS incremental_revenue,
           sqrt(var_samp(spent) FILTER (NOT held_out) / exposed_members
                + var_samp(spent) FILTER (held_out) / holdout_members) AS revenue_error
    FROM outcomes
    GROUP BY platform, start_date, end_date
)
SELECT platform, start_date, end_date, COLUMNS('^(exposed|holdout)_.*'),
       if(least(exposed_members, holdout_members) > 1,
          exposed_members * COLUMNS('^incremental_.*|.*_error$'), NULL) AS '\0'
FROM tests
