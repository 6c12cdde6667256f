"""Channel performance trends over time.

Most functions read the channel mart, which has only a few rows per calendar day regardless of
source data volume, so windows partitioned by channel stay small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, isnotnull, when

from spendtrace.functions import metrics
from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.channels import (
    ALL_CHANNELS,
    explode_channels,
    is_paid,
    explode_channel_rollup,
)
from spendtrace.functions.columns import exprs, to_sql_literals
from spendtrace.functions.dates import month_start
from spendtrace.functions.frames import union_all
from spendtrace.operators.channel_marts import CHANNEL_DAY_KEY
from spendtrace.operators.customers import customer_timeline, is_first_in_period

GRAINS = ("week", "month", "quarter", "year")


def on_date_spine(channel_days: DataFrame, *measures: str) -> DataFrame:
    """Join measures to a spine of every channel and day in the date range, filling gaps with 0."""
    return (
        channel_days.selectExpr(
            "explode(sequence(min(date_day), max(date_day))) AS date_day"
        )
        .withColumn("channel", explode_channels())
        .join(channel_days, list(CHANNEL_DAY_KEY), "left")
        .selectExpr(
            *CHANNEL_DAY_KEY, *(f"coalesce({name}, 0) AS {name}" for name in measures)
        )
    )


def monthly_spend(ads: DataFrame) -> DataFrame:
    """Sum ad `spend` by `month` and `channel`, excluding rows with a null date."""
    return (
        ads.groupBy(month_start("date_day").alias("month"), "channel")
        .agg(*null_safe_sums("spend"))
        .filter("month IS NOT NULL")
    )


def rolling_efficiency(channel_days: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling totals, ROAS and customer acquisition cost for each channel and day."""
    measures = ("spend", "revenue", "new_customers")
    window = f"PARTITION BY channel ORDER BY date_day ROWS {days - 1:d} PRECEDING"
    rolling_totals = on_date_spine(channel_days, *measures).selectExpr(
        "*",
        *(
            f"sum({measure}) OVER ({window}) AS {measure}_{days}d"
            for measure in measures
        ),
    )
    return rolling_totals.withColumns(
        {
            f"roas_{days}d": safe_divide(f"revenue_{days}d", f"spend_{days}d"),
            f"cac_{days}d": safe_divide(f"spend_{days}d", f"new_customers_{days}d"),
        }
    )


def period_rollup(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute channel totals, distinct customers and growth by week, month, quarter and year."""
    daily_spend = ads.groupBy(*CHANNEL_DAY_KEY).agg(*null_safe_sums("spend"))
    customers_sql = (
        f"if(channel = '{ALL_CHANNELS}', arrivals, channel_arrivals)[grain_number]"
    )
    period_totals = (
        union_all([daily_spend, _aggregate_daily_sales(orders)])
        .filter("date_day IS NOT NULL")
        .selectExpr(
            "*",
            f"posexplode(array({to_sql_literals(GRAINS)})) AS (grain_number, grain)",
        )
        .withColumn("channel", explode_channel_rollup())
        .groupBy("grain", *exprs(period_start="trunc(date_day, grain)"), "channel")
        .agg(
            *null_safe_sums(
                "spend", "revenue", "orders", "new_customers", customers=customers_sql
            )
        )
    )
    window = "OVER (PARTITION BY grain, channel ORDER BY period_start)"
    is_consecutive = f"lag(period_start) {window} = trunc(period_start - 1, grain)"
    previous_revenue = f"if({is_consecutive}, lag(revenue) {window}, NULL)"
    return period_totals.select(
        "*",
        safe_divide("revenue", "spend").alias("roas"),
        metrics.cac(),
        (safe_divide("revenue", previous_revenue) - 1).alias("revenue_growth"),
    )


def platform_overclaim(channel_days: DataFrame) -> DataFrame:
    """Compare platform-reported conversions and value with recorded sales, by month and channel."""
    measures = null_safe_sums(
        "spend",
        claimed_conversions="platform_conversions",
        claimed_value="platform_conversion_value",
        recorded_orders="orders",
        recorded_revenue="revenue",
        value_gap="platform_conversion_value - revenue",
    )
    return (
        channel_days.filter(is_paid("channel") & isnotnull("date_day"))
        .groupBy(month_start("date_day").alias("month"), "channel")
        .agg(*measures)
        .withColumn("claim_ratio", safe_divide("claimed_value", "recorded_revenue"))
        .withColumn("roas_gap", safe_divide("value_gap", "spend"))
    )


def first_touch_revenue(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly channel revenue and ROAS under order-channel and first-touch attribution."""
    attribution_sql = """
        stack(2, channel, revenue, NULL, acquisition_channel, NULL, revenue)
        AS (channel, own_revenue, first_touch_revenue)
    """
    attributed_revenue = (
        customer_timeline(orders)
        .filter("order_date IS NOT NULL")
        .groupBy(
            month_start("order_date").alias("month"), "channel", "acquisition_channel"
        )
        .agg(*null_safe_sums("revenue"))
        .selectExpr("month", attribution_sql)
    )
    return (
        union_all([monthly_spend(ads), attributed_revenue])
        .groupBy("month", "channel")
        .agg(*null_safe_sums("spend", "own_revenue", "first_touch_revenue"))
        .withColumn("own_roas", safe_divide("own_revenue", "spend"))
        .withColumn("first_touch_roas", safe_divide("first_touch_revenue", "spend"))
    )


def _aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders by channel and day, with counts of identified customers for each grain.

    `arrivals` counts a customer on their first order of the period, and `channel_arrivals` on
    their first per channel in that period. Unlike distinct counts, these are additive across days.
    """
    lag_sql = (
        "lag(order_date) OVER (PARTITION BY customer_id, channel ORDER BY order_date)"
    )
    customer_counts = [
        array(
            *(
                count(when(is_first_in_period(g, lag_column), expr("customer_id")))
                for g in GRAINS
            )
        ).alias(name)
        for name, lag_column in (
            ("arrivals", "previous_date"),
            ("channel_arrivals", "previous_own"),
        )
    ]
    return (
        customer_timeline(orders)
        .filter("order_date IS NOT NULL")
        .selectExpr("*", f"{lag_sql} AS previous_own")
        .groupBy(*exprs(date_day="order_date"), "channel")
        .agg(
            *null_safe_sums(
                "revenue", "orders", new_customers="int(previous_date IS NULL)"
            ),
            *customer_counts,
        )
    )
