"""Customer order sequences and first-touch acquisition.

Null customer ids are treated as a single customer, as is a shared id such as `guest`. Only
`customer_orders` has to number every order. The other operators aggregate hot keys on the map
side, so they are unaffected by customer skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spendtrace.functions.columns import exprs, nulls_last_key
from spendtrace.functions.dates import calendar_months_between
from spendtrace.operators.sequences import Sequences, first_value, position
from spendtrace.operators.skew import find_hot_keys

# Sort key for a customer's orders, each column ascending with nulls last. Ids are strings, so on
# the same day '10' sorts before '9'.
ORDER_SEQUENCE_COLUMNS = ("order_date", "order_id", "channel", "revenue")

_CUSTOMER_ORDER_WINDOW = """
    PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id NULLS LAST, channel
"""


def customer_orders(orders: DataFrame) -> DataFrame:
    """Number each customer's staged orders and add acquisition, cohort and age columns."""
    columns = ("order_id", "customer_id", "order_date", "revenue", "channel")
    numbered = Sequences.of(
        orders.select(*columns), "customer_id", ORDER_SEQUENCE_COLUMNS
    ).with_columns(
        order_number=position(),
        first_order_date=first_value("order_date"),
        acquisition_channel=first_value("channel"),
    )
    enriched = numbered.rows().selectExpr(
        *columns,
        "int(order_number) AS order_number",
        "first_order_date",
        "acquisition_channel",
        "order_number = 1 AS is_first_order",
        "trunc(first_order_date, 'month') AS cohort_month",
    )
    age = calendar_months_between("order_date", "first_order_date")
    return enriched.withColumn("months_since_first_order", age)


def first_orders(orders: DataFrame, /, **aggregates: str) -> DataFrame:
    """Return each customer's first order, as ranked by `customer_orders`, with any SQL aggregates."""
    first_order = F.min(nulls_last_key(*ORDER_SEQUENCE_COLUMNS)).alias("first")
    return (
        orders.groupBy("customer_id")
        .agg(first_order, *exprs(**aggregates))
        .selectExpr(
            "customer_id",
            *(f"first.{name}" for name in ORDER_SEQUENCE_COLUMNS),
            *aggregates,
        )
    )


def customer_timeline(orders: DataFrame) -> DataFrame:
    """Build each customer's purchase timeline, for analyses that don't need order-level detail.

    Each row has a `customer_id`, `order_date`, `channel`, `revenue` and `orders` count, and usually
    represents one order. Orders for hot keys are pre-aggregated by day, channel and sign of
    revenue to keep window partitions small. Each row also has:

    * `first_order_date` and `acquisition_channel`;
    * `previous_date`, the date of the previous row;
    * `opening_revenue`, whose minimum is the revenue of the customer's first order.

    The result is partitioned by customer, so grouping it by customer needs no further shuffle.
    """
    columns = ("customer_id", *ORDER_SEQUENCE_COLUMNS)
    timeline = orders.selectExpr(*columns, "1L AS orders", "revenue AS opening_revenue")
    if hot_keys := find_hot_keys(orders, "customer_id"):
        opening_revenue = F.min(nulls_last_key("order_id", "revenue"))["revenue"].alias(
            "opening_revenue"
        )
        daily_aggs = exprs(
            order_id="min(order_id)", revenue="sum(revenue)", orders="count(*)"
        )
        pre_aggregated = (
            orders.filter(hot_keys.match)
            .groupBy(
                *exprs("customer_id", "order_date", "channel", sign="sign(revenue)")
            )
            .agg(*daily_aggs, opening_revenue)
        )
        timeline = timeline.filter(~hot_keys.match).unionByName(
            pre_aggregated.drop("sign")
        )
    cumulative_window = f"{_CUSTOMER_ORDER_WINDOW} ROWS UNBOUNDED PRECEDING"
    return timeline.selectExpr(
        "customer_id",
        "order_date",
        "channel",
        "revenue",
        "orders",
        f"first(order_date) OVER ({cumulative_window}) AS first_order_date",
        f"first(channel) OVER ({cumulative_window}) AS acquisition_channel",
        f"lag(order_date) OVER ({_CUSTOMER_ORDER_WINDOW}) AS previous_date",
        f"if(rank() OVER ({_CUSTOMER_ORDER_WINDOW}) = 1, opening_revenue, NULL) AS opening_revenue",
    )


def is_first_in_period(grain: str, previous_date: str = "previous_date") -> Column:
    """Flag each customer's first timeline row in a calendar week, month, quarter or year.

    Counting flagged rows gives a distinct customer count. Null dates form a separate period.
    """
    return expr(
        f"trunc(order_date, '{grain}') IS DISTINCT FROM trunc({previous_date}, '{grain}')"
    )


def dated_customer_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null customer id and order date."""
    return orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def acquisition_restatements(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return customers whose first-order date or channel differs between two order snapshots.

    `kind` is the first that applies of 'gained', 'lost', 'rechanneled' and 'redated'.
    """
    old, new = (
        first_orders(dated_customer_orders(orders)).selectExpr(
            "customer_id",
            f"order_date AS {prefix}_first_date",
            f"channel AS {prefix}_channel",
        )
        for prefix, orders in (("old", old_orders), ("new", new_orders))
    )
    change_type = """
        CASE WHEN old_channel IS NULL THEN 'gained'
             WHEN new_channel IS NULL THEN 'lost'
             WHEN old_channel != new_channel THEN 'rechanneled'
             WHEN old_first_date != new_first_date THEN 'redated' END AS kind
    """
    return (
        old.join(new, "customer_id", "full")
        .selectExpr("*", change_type)
        .filter("kind IS NOT NULL")
    )
