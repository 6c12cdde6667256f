"""SQL definitions of the five models that are published as catalog views.

The staging views are built from the same expressions as `spendtrace.operators.staging`.
Each references its raw table as `loaded`.
"""

from collections.abc import Mapping, Sequence

from spendtrace.operators import staging
from spendtrace.operators.skew import DEFAULT_MIN_HOT_ROWS


def _staged(
    columns: Sequence[str],
    inner_exprs: Mapping[str, str],
    outer_exprs: Mapping[str, str],
) -> str:
    """Build a query that applies `inner_exprs` to raw columns, then `outer_exprs` to the result."""

    def build_select_list(names: Sequence[str], column_exprs: Mapping[str, str]) -> str:
        return ", ".join(f"{column_exprs.get(name, name)} AS {name}" for name in names)

    inner = build_select_list(
        [name for name in columns if name not in outer_exprs], inner_exprs
    )
    return f"SELECT {build_select_list(columns, outer_exprs)}\nFROM (SELECT {inner} FROM loaded)"


_CLEANED_SOURCE, _CHANNEL = staging.channel_mapping_steps()

STAGE_META_ADS = _staged(
    staging.AD_COLUMNS, staging.META_COLUMN_EXPRS, staging.AD_KEY_EXPRS
)
STAGE_GOOGLE_ADS = _staged(
    staging.AD_COLUMNS, staging.GOOGLE_COLUMN_EXPRS, staging.AD_KEY_EXPRS
)
STAGE_ORDERS = _staged(
    staging.ORDER_COLUMNS, staging.ORDER_COLUMN_EXPRS | _CLEANED_SOURCE, _CHANNEL
)

AD_SPEND_UNIONED = (
    "SELECT * FROM stage_meta_ads UNION ALL SELECT * FROM stage_google_ads"
)

# Limits the size of the hot customer broadcast. Any beyond it each have under 1/10,000 of orders.
_MAX_HOT_CUSTOMERS = 10_000


def customer_orders_view(min_hot_rows: int = DEFAULT_MIN_HOT_ROWS) -> str:
    """Build the SQL that numbers each customer's orders. `min_hot_rows` only affects performance.

    Most customers' orders are numbered with a single window. A hot customer's orders are numbered
    within each day and offset by the order count of earlier days, so no one task processes all.
    """
    return f"""
SELECT order_id, customer_id, order_date, revenue, channel,
    int(place) AS order_number,
    first_order_date,
    acquisition_channel,
    place = 1 AS is_first_order,
    trunc(first_order_date, 'month') AS cohort_month,
    (year(order_date) - year(first_order_date)) * 12
        + month(order_date) - month(first_order_date) AS months_since_first_order
FROM (
    WITH hot AS (
        SELECT hot_id
        FROM (SELECT customer_id AS hot_id, count(*) AS orders FROM stage_orders GROUP BY ALL)
        WHERE orders >= {min_hot_rows}
        ORDER BY orders DESC, hot_id LIMIT {_MAX_HOT_CUSTOMERS}
    ), ordinary_orders AS (
        SELECT /*+ BROADCAST(hot) */ *
        FROM stage_orders LEFT ANTI JOIN hot ON customer_id <=> hot_id
    ), hot_orders AS (
        SELECT /*+ BROADCAST(hot) */ *, struct(customer_id, order_date) AS customer_day
        FROM stage_orders LEFT SEMI JOIN hot ON customer_id <=> hot_id
    ), hot_days AS (
        SELECT struct(customer_id, order_date) AS customer_day,
            (sum(orders) OVER days) - orders AS earlier_orders,
            first(order_date) OVER days AS first_order_date,
            first(opening.channel) OVER days AS acquisition_channel
        FROM (
            SELECT customer_id, order_date, count(*) AS orders,
                min(struct(order_id IS NULL, order_id, channel)) AS opening
            FROM hot_orders
            GROUP BY customer_id, order_date
        )
        WINDOW days AS (
            PARTITION BY customer_id ORDER BY order_date NULLS LAST ROWS UNBOUNDED PRECEDING
        )
    ), ordinary_numbered AS (
        SELECT order_id, customer_id, order_date, revenue, channel,
            row_number() OVER so_far AS place,
            first(order_date) OVER so_far AS first_order_date,
            first(channel) OVER so_far AS acquisition_channel
        FROM ordinary_orders
        WINDOW so_far AS (
            PARTITION BY customer_id
            ORDER BY order_date NULLS LAST, order_id NULLS LAST, channel, revenue NULLS LAST
            ROWS UNBOUNDED PRECEDING
        )
    )
    SELECT * FROM ordinary_numbered
    UNION ALL
    SELECT order_id, customer_id, order_date, revenue, channel,
        earlier_orders + row_number() OVER (
            PARTITION BY customer_day ORDER BY order_id NULLS LAST, channel, revenue NULLS LAST
        ),
        first_order_date,
        acquisition_channel
    FROM hot_orders JOIN hot_days USING (customer_day)
)
"""


CUSTOMER_ORDERS = customer_orders_view()
