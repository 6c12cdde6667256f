"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, not input rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    unix_date,
    xxhash64,
)

from spendtrace.functions.amounts import safe_divide
from spendtrace.functions.channels import CHANNELS, explode_channel_rollup
from spendtrace.functions.dates import month_start, utc_date
from spendtrace.operators.customers import dated_customer_orders

ORDER_VALUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def rolling_customers(
    orders: DataFrame, window_days: Sequence[int] = (7, 28, 90), precision: int = 13
) -> DataFrame:
    """Estimate rolling distinct customers for each day with orders, per channel and overall.

    Builds one HyperLogLog sketch per day and channel, then merges them over each window. The
    default precision has a standard error of about 1.2%.
    """
    daily_sketches = (
        dated_customer_orders(orders)
        .groupBy(col("order_date").alias("date_day"), "channel")
        .agg(hll_sketch_agg(xxhash64("customer_id"), precision).alias("buyers"))
        .withColumn("channel", explode_channel_rollup())
        .groupBy("date_day", "channel")
        .agg(hll_union_agg("buyers").alias("buyers"))
    )
    window = Window.partitionBy("channel").orderBy(unix_date("date_day"))
    rolling_counts = {
        f"customers_{days}d": hll_sketch_estimate(
            hll_union_agg("buyers").over(window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_sketches.withColumns(rolling_counts).drop("buyers")


def channel_overlap(orders: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the number of customers shared by each pair of channels.

    Theta sketches support intersection as well as union. They are pivoted into one row, which is
    expanded into the fixed list of channel pairs. The default precision has a 0.6% standard error.
    """
    channel_sketches = (
        orders.filter(isnotnull("customer_id"))
        .groupBy("channel")
        .agg(theta_sketch_agg(xxhash64("customer_id"), precision).alias("audience"))
        .groupBy()
        .pivot("channel", list(CHANNELS))
        .agg(first("audience"))
    )
    pairs_sql = ", ".join(
        f"struct('{a}' AS channel_a, '{b}' AS channel_b, {a} AS a, {b} AS b)"
        for a, b in combinations(sorted(CHANNELS), 2)
    )
    overlap_sql = "theta_sketch_estimate(theta_intersection(a, b))"
    estimates = (
        channel_sketches.selectExpr(f"inline(array({pairs_sql}))")
        .dropna()
        .selectExpr(
            "*",
            "theta_sketch_estimate(a) AS customers_a",
            "theta_sketch_estimate(b) AS customers_b",
            f"theta_sketch_estimate(theta_union(a, b, {precision:d})) AS customers_either",
        )
        .selectExpr(
            "*", f"least({overlap_sql}, customers_a, customers_b) AS customers_both"
        )
        .drop("a", "b")
    )
    return estimates.withColumn(
        "jaccard", safe_divide("customers_both", "customers_either")
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of positive order values by month and channel (rank error 1/accuracy)."""
    sales = orders.filter(isnotnull("order_date") & (col("revenue") > 0))
    levels = list(ORDER_VALUE_QUANTILES.values())
    summaries = sales.groupBy(month_start("order_date").alias("month"), "channel").agg(
        count("*").alias("orders"),
        percentile_approx(col("revenue").cast("double"), levels, accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: col("quantiles")[i] for i, name in enumerate(ORDER_VALUE_QUANTILES)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")


def heavy_visitors(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all visitors with at least `share` of a month's rows, and none below `share / 2`.

    A frequent-items sketch with 20/share counters has an error below `share / 5`, so a threshold
    of `0.75 * share` separates the two cases.
    """
    top_visitors = call_function(
        "approx_top_k", col("visitor_id"), lit(round(2 / share)), lit(round(20 / share))
    )
    monthly_counts = (
        sessions.filter(isnotnull("visitor_id"))
        .withColumn("day", utc_date("started_at"))
        .groupBy(month_start("day").alias("month"))
        .agg(top_visitors.alias("frequent"), count("*").alias("month_rows"))
    )
    visitors = monthly_counts.select(
        "month", inline("frequent").alias("visitor_id", "visitor_rows"), "month_rows"
    )
    return visitors.filter(col("visitor_rows") >= 0.75 * share * col("month_rows"))
