"""Backfill channels across the full order history from staff reviews of unmapped sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.channels import CHANNELS, UNMAPPED_CHANNEL
from spendtrace.functions.dates import month_start
from spendtrace.functions.frames import union_all
from spendtrace.operators.channel_marts import blended_daily, channel_daily
from spendtrace.operators.cohorts import cohort_ltv
from spendtrace.operators.staging import with_channel
from spendtrace.operators.versions import latest
from spendtrace.storage.scratch import temporary_tables
from spendtrace.storage.warehouse import ANALYTICS, Warehouse

_COMPARISON_METRICS = ("orders", "revenue", "new_customers")
_COMPARISON_SIDES = ("before", "after")


def remap_channels(
    ads: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    namespace: str = ANALYTICS,
) -> DataFrame:
    """Overwrite `source_verdicts` and the three marts; return a monthly before/after comparison.

    Expects staged ads and orders. The join runs once, on unmapped orders only, and the raw tables
    are left unchanged.
    """
    verdicts_df = warehouse.replace(
        namespace, "source_verdicts", source_verdicts(reviews)
    )
    is_unmapped = col("channel") == UNMAPPED_CHANNEL
    reviewed_df = (
        orders.filter(is_unmapped)
        .join(verdicts_df.select("utm_source", "verdict"), "utm_source", "left")
        .withColumn("channel", coalesce("verdict", "channel"))
    )
    with temporary_tables(warehouse.spark) as materializer:
        remapped_df = orders.filter(~is_unmapped).unionByName(
            materializer(reviewed_df.drop("verdict"), "orders")
        )
        marts = {
            "channel_daily": channel_daily(ads, remapped_df),
            "cohort_ltv": cohort_ltv(remapped_df),
        }
        after_df = warehouse.replace_all(namespace, marts)["channel_daily"]
    warehouse.replace(namespace, "blended_daily", blended_daily(after_df))
    return compare_monthly_metrics(channel_daily(ads, orders), after_df)


def source_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review's `verdict` for each normalized source with no channel mapping.

    Reviews that don't specify one of the five channels are ignored.
    """
    valid_df = reviews.filter(col("channel").isin(*CHANNELS)).selectExpr(
        "*", "channel AS verdict"
    )
    unmapped_df = (
        with_channel(valid_df)
        .filter(col("channel") == UNMAPPED_CHANNEL)
        .drop("channel")
    )
    return latest(unmapped_df, ["utm_source"], ["reviewed_at", "review_id"])


def compare_monthly_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two channel marts built from the same ads, by month and channel."""
    unioned_df = union_all(
        [
            before_df.withColumnsRenamed(
                {name: f"{name}_before" for name in _COMPARISON_METRICS}
            ).drop("spend"),
            after_df.withColumnsRenamed(
                {name: f"{name}_after" for name in _COMPARISON_METRICS}
            ),
        ]
    )
    return (
        unioned_df.filter("date_day IS NOT NULL")
        .groupBy(month_start("date_day").alias("month"), "channel")
        .agg(
            *null_safe_sums(
                "spend",
                *(
                    f"{name}_{side}"
                    for name in _COMPARISON_METRICS
                    for side in _COMPARISON_SIDES
                ),
            )
        )
        .withColumns(
            {
                f"cac_{s}": safe_divide("spend", f"new_customers_{s}")
                for s in _COMPARISON_SIDES
            }
        )
        .withColumns(
            {
                f"roas_{s}": safe_divide(f"revenue_{s}", "spend")
                for s in _COMPARISON_SIDES
            }
        )
    )
