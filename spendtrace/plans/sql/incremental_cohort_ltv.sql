-- amounts: revenue, cumulative_revenue
-- using order_changes_merge as stage_orders
SELECT * FROM cohort_ltv WHERE months_since_first_order IS NOT NULL
