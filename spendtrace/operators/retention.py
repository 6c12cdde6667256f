"""Customer retention, time to repeat purchase, and channel transitions between orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    count,
    datediff,
    desc,
    expr,
    product,
)

from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import calendar_months_between, month_start
from spendtrace.operators.customers import (
    ORDER_SEQUENCE_COLUMNS,
    customer_timeline,
    dated_customer_orders,
    is_first_in_period,
)
from spendtrace.operators.sequences import Sequences, previous_row


def growth_accounting(orders: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers by month and acquisition channel.

    Lapsed customers are the previous month's active customers minus those retained, so each
    month's counts are also emitted for the following month.
    """
    monthly_activity = (
        customer_timeline(dated_customer_orders(orders))
        .filter(is_first_in_period("month"))
        .withColumn(
            "months_away", calendar_months_between("order_date", "previous_date")
        )
        .groupBy(
            month_start("order_date").alias("month"),
            "acquisition_channel",
            "months_away",
        )
        .agg(count("*").alias("customers"))
    )
    count_exprs = null_safe_sums(
        new_customers="if(delay = 0 AND months_away IS NULL, customers, 0)",
        retained_customers="if(delay = 0 AND months_away = 1, customers, 0)",
        returning_customers="if(delay = 0 AND months_away > 1, customers, 0)",
        lapsed_customers="if(delay = 1, customers, if(months_away = 1, -customers, 0))",
        active_customers="if(delay = 0, customers, 0)",
    )
    monthly_counts = (
        monthly_activity.selectExpr("*", "explode(array(0, 1)) AS delay")
        .withColumn("month", add_months("month", "delay"))
        .groupBy("month", "acquisition_channel")
        .agg(*count_exprs)
    )
    # Drop the last month, which is past the end of the data and contains only lapsed customers.
    # The unpartitioned window processes only one row per month and channel.
    flagged = monthly_counts.selectExpr(
        "*", "month < max(month) OVER () AS is_observed"
    )
    return flagged.filter("is_observed").drop("is_observed")


def second_order_survival(orders: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days to first repeat purchase, by acquisition channel.

    Customers who haven't reordered are right-censored at the last order date in the data.
    """
    reorder_sql = (
        "min(order_date) FILTER (WHERE order_date > first_order_date AND revenue > 0)"
    )
    observed_until = coalesce("reorder_date", orders.agg(F.max("order_date")).scalar())
    durations = (
        customer_timeline(dated_customer_orders(orders))
        .groupBy("customer_id", "first_order_date", "acquisition_channel")
        .agg(*exprs(reorder_date=reorder_sql))
        .withColumn("days", datediff(observed_until, "first_order_date"))
        .groupBy("acquisition_channel", "days")
        .agg(*exprs(leaving="count(*)", reordered="count(reorder_date)"))
    )
    channel_window = Window.partitionBy("acquisition_channel")
    at_risk = F.sum("leaving").over(channel_window.orderBy(desc("days")))
    survival = product(expr("1 - reordered / at_risk")).over(
        channel_window.orderBy("days")
    )
    return (
        durations.select(
            "acquisition_channel", "days", at_risk.alias("at_risk"), "reordered"
        )
        .filter("reordered > 0")
        .withColumn("waiting_share", survival)
    )


def repeat_channel_flows(orders: DataFrame) -> DataFrame:
    """Compute count, share, revenue and mean gap per channel pair of consecutive orders."""
    customer_orders = dated_customer_orders(orders).select(
        "customer_id", *ORDER_SEQUENCE_COLUMNS
    )
    transitions = (
        Sequences.of(customer_orders, "customer_id", ORDER_SEQUENCE_COLUMNS)
        .with_columns(before=previous_row("order_date", "channel"))
        .rows()
        .filter("before IS NOT NULL")
        .groupBy(*exprs(from_channel="before.channel", to_channel="channel"))
        .agg(
            *null_safe_sums(
                "revenue", pairs="1", gap_days="datediff(order_date, before.order_date)"
            )
        )
    )
    return transitions.select(
        "from_channel",
        "to_channel",
        "pairs",
        safe_divide("pairs", "sum(pairs) OVER (PARTITION BY from_channel)").alias(
            "share"
        ),
        "revenue",
        safe_divide("gap_days", "pairs").alias("mean_gap_days"),
    )
