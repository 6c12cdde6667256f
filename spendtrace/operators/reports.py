"""The three summary reports, each built from one mart and sorted for presentation."""

from pyspark.sql import DataFrame

from spendtrace.functions import metrics
from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.channels import is_paid
from spendtrace.functions.dates import month_start
from spendtrace.operators.cohorts import AGE_COLUMN

LTV_HORIZON_MONTHS = 6


def monthly_mer(blended_days: DataFrame) -> DataFrame:
    """Compute monthly spend, revenue and MER (a ratio of sums, not a mean of daily ratios)."""
    monthly_totals = blended_days.groupBy(month_start("date_day").alias("month")).agg(
        *null_safe_sums(spend="total_spend", revenue="total_revenue")
    )
    return monthly_totals.select("*", metrics.mer()).orderBy("month")


def roas_comparison(channel_days: DataFrame) -> DataFrame:
    """Compare platform-reported ROAS with order-attributed ROAS for each paid channel."""
    paid = channel_days.filter(is_paid("channel"))
    totals = paid.groupBy("channel").agg(
        *null_safe_sums("spend", "platform_conversion_value", "revenue")
    )
    channel_roas = totals.select(
        "channel", metrics.platform_roas(), metrics.attributed_roas()
    )
    return channel_roas.orderBy("channel")


def ltv_curve(cohorts: DataFrame, months: int = LTV_HORIZON_MONTHS) -> DataFrame:
    """Compute lifetime value per customer by acquisition channel and age, pooled across cohorts.

    Each age includes only the cohorts with orders at that age, so the curve can decrease.
    """
    return (
        cohorts.filter(f"{AGE_COLUMN} BETWEEN 0 AND {months:d}")
        .groupBy("acquisition_channel", AGE_COLUMN)
        .agg(safe_divide("sum(cumulative_revenue)", "sum(cohort_size)").alias("ltv"))
        .orderBy("acquisition_channel", AGE_COLUMN)
    )
