"""Household identity resolution: customer ids that share devices are probably one buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from spendtrace.functions import metrics
from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.frames import union_all
from spendtrace.operators.components import connected_components
from spendtrace.operators.customers import dated_customer_orders, first_orders
from spendtrace.operators.skew import with_group_aggregates
from spendtrace.operators.trends import monthly_spend

# Devices with more customers than this are considered public (e.g. POS terminals) and not linked.
MAX_CUSTOMERS_PER_DEVICE = 10


def device_links(
    sessions: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_DEVICE
) -> DataFrame:
    """Build edges from each customer on a private device to that device's minimum customer id."""
    device_customers = sessions.select("visitor_id", "customer_id").dropna().distinct()
    window = "PARTITION BY visitor_id"
    # max_customers + 1 rows are enough to identify a public device. Spark applies this limit
    # before the shuffle, so public devices don't cause skewed tasks.
    ranked = device_customers.selectExpr(
        "*", f"row_number() OVER ({window} ORDER BY customer_id) AS place"
    ).filter(f"place <= {max_customers + 1:d}")
    candidates = ranked.selectExpr(
        "*",
        f"max(place) OVER ({window}) AS users",
        f"min(customer_id) OVER ({window}) AS anchor",
    )
    return candidates.filter(f"users <= {max_customers:d} AND place > 1").select(
        "customer_id", "anchor"
    )


def linked_customers(sessions: DataFrame) -> DataFrame:
    """Label each customer that shares a private device with their household's `component`."""
    return connected_components(device_links(sessions)).withColumnRenamed(
        "node", "customer_id"
    )


def customer_households(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return every known customer with their household's id (its minimum customer id) and size."""
    households = with_group_aggregates(
        linked_customers(sessions),
        ["component"],
        "customer_id",
        household_id=("min", "customer_id"),
        household_size=("sum", "1"),
    )
    customer_ids = orders.select("customer_id").union(sessions.select("customer_id"))
    return (
        customer_ids.dropna()
        .distinct()
        .join(households, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(household_id, customer_id) AS household_id",
            "coalesce(household_size, 1) AS household_size",
        )
    )


def household_cac(ads: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute acquisition cost per customer id and per household, by month and channel.

    A customer's first order counts as a new household unless another member ordered first. Only
    linked customers need to be compared, and the earliest in each household is counted.
    """
    acquisitions = first_orders(dated_customer_orders(orders))
    labelled = acquisitions.join(linked_customers(sessions), "customer_id", "left")
    household_first_orders = (
        labelled.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min(struct("order_date", "customer_id", "channel")).alias("founder"))
        .select("founder.*")
    )
    group_keys = ("trunc(order_date, 'month') AS month", "channel")
    contributions = [
        monthly_spend(ads),
        labelled.selectExpr(
            *group_keys,
            "1 AS new_customers",
            "int(component IS NULL) AS new_households",
        ),
        household_first_orders.selectExpr(*group_keys, "1 AS new_households"),
    ]
    monthly_totals = (
        union_all(contributions)
        .groupBy("month", "channel")
        .agg(*null_safe_sums("spend", "new_customers", "new_households"))
    )
    cost_per_household = safe_divide("spend", "new_households").alias("household_cac")
    return monthly_totals.select("*", metrics.cac(), cost_per_household)
