"""Customer lifetime value, RFM scoring and revenue concentration."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from spendtrace.functions.amounts import (
    AMOUNT_TOTAL_TYPE,
    median_of_sorted,
    safe_divide,
    null_safe_sums,
)
from spendtrace.functions.channels import channel_bit
from spendtrace.functions.columns import exprs
from spendtrace.operators.customers import (
    customer_timeline,
    dated_customer_orders,
    first_orders,
)
from spendtrace.operators.sequences import Sequences, position, running_total
from spendtrace.storage.scratch import materialize

ACQUISITION_COLUMNS = ("customer_id", "first_order_date", "acquisition_channel")


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Summarise acquisition, orders, refunds, revenue and purchase interval per known customer."""
    # Only a day's first row has a non-zero gap, so each list holds at most one value per day.
    gaps = "sort_array(collect_list(nullif(datediff(order_date, previous_date), 0)))"
    return (
        customer_timeline(orders.filter("customer_id IS NOT NULL"))
        .withColumn("channel_bit", channel_bit("channel"))
        .groupBy(*ACQUISITION_COLUMNS)
        .agg(
            F.max("order_date").alias("last_order_date"),
            *null_safe_sums(
                "orders", refunds="if(revenue < 0, orders, 0)", revenue="revenue"
            ),
            *exprs(channels_used="bit_count(bit_or(channel_bit))", gaps=gaps),
        )
        .withColumn("median_gap_days", median_of_sorted("gaps"))
        .drop("gaps")
    )


def early_outcomes(orders: DataFrame, days: int) -> DataFrame:
    """Summarise each customer's dated orders within `days` days of their first order.

    `value` is net revenue over that period, including the first day. `repeated` is true if the
    customer placed an order with positive revenue on a later day.
    """
    outcome_aggs = exprs(
        first_order_revenue="min(opening_revenue)",
        value="coalesce(sum(revenue), 0)",
        repeated="count_if(order_date > first_order_date AND revenue > 0) > 0",
    )
    return (
        customer_timeline(dated_customer_orders(orders))
        .filter(f"datediff(order_date, first_order_date) <= {days:d}")
        .groupBy(*ACQUISITION_COLUMNS)
        .agg(*outcome_aggs)
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute `recency_days`, `frequency` and `monetary` per customer, materialized for reuse."""
    customers = materialize(
        dated_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            *null_safe_sums(frequency="1", monetary="revenue"),
        ),
        "rfm",
    )
    latest_day = lit(customers.agg(F.max("last_day")).first()[0]).cast("date")
    recency = datediff(latest_day, "last_day").alias("recency_days")
    return customers.select("customer_id", recency, "frequency", "monetary")


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Return each customer's RFM measures with scores from 1 (worst) to 5 (best)."""
    measures = {
        "recency_score": "-recency_days",
        "frequency_score": "frequency",
        "monetary_score": "monetary",
    }
    return with_rank_scores(rfm_measures(orders), measures)


def with_rank_scores(
    df: DataFrame, measures: Mapping[str, str], num_bins: int = 5
) -> DataFrame:
    """Add exact quantile scores: 1 + floor(num_bins * rows with a lower measure / total rows).

    Distinct values are ranked to find the minimum value for each score. Rows are then compared
    with these few thresholds, which avoids sorting or joining the full DataFrame.
    """
    entries = (
        f"'{name}', CAST({expr} AS {AMOUNT_TOTAL_TYPE})"
        for name, expr in measures.items()
    )
    unpivoted = df.selectExpr(f"explode(map({', '.join(entries)})) AS (measure, value)")
    counts = materialize(unpivoted.groupBy("measure", "value").count(), "values")
    thresholds = (
        Sequences.of(counts, "measure", ["value"])
        .with_columns(up_to=running_total("count"))
        .rows()
        .groupBy(
            *exprs(
                "measure", score=f"1 + (up_to - count) * {num_bins:d} div {df.count()}"
            )
        )
        .agg(F.min("value"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        score_exprs = [
            f"if({measures[name]} >= {min_value:f}, {score}, 1)"
            for measure, score, min_value in thresholds
            if measure == name
        ]
        return F.expr(f"greatest({', '.join(['1', '1', *score_exprs])})")

    return df.withColumns({name: build_score_column(name) for name in measures})


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Aggregate customers and revenue by lifetime-revenue decile (1 = top) and acquisition channel."""
    identified_orders = orders.filter("customer_id IS NOT NULL")
    customers = materialize(
        first_orders(
            identified_orders, negated_revenue="-coalesce(sum(revenue), 0)"
        ).selectExpr(
            "customer_id",
            "channel AS acquisition_channel",
            "negated_revenue",
            "true AS everyone",
        ),
        "customers",
    )
    decile_totals = (
        Sequences.of(customers, "everyone", ["negated_revenue", "customer_id"])
        .with_columns(place=position())
        .rows()
        .selectExpr(
            "*", f"int(1 + (place - 1) * 10L div {customers.count()}) AS decile"
        )
        .groupBy("decile", "acquisition_channel")
        .agg(*null_safe_sums(customers="1", revenue="-negated_revenue"))
    )
    # These windows are cheap: the input has only one row per decile and channel.
    return decile_totals.withColumns(
        {
            "decile_share": safe_divide(
                "customers", "sum(customers) OVER (PARTITION BY decile)"
            ),
            "revenue_share": safe_divide("revenue", "sum(revenue) OVER ()"),
        }
    )
