"""Canonical definitions of the marketing metrics.

Each is a ratio of totals, aliased to its mart column name, and null if the denominator is zero.
Arguments are the names of the columns that hold the totals.
"""

from pyspark.sql import Column

from spendtrace.functions.amounts import safe_divide


def ctr() -> Column:
    """Click-through rate, as a fraction."""
    return safe_divide("clicks", "impressions").alias("ctr")


def cpc() -> Column:
    """Cost per click."""
    return safe_divide("spend", "clicks").alias("cpc")


def cpa(conversions: str = "platform_conversions") -> Column:
    """Cost per platform-reported conversion."""
    return safe_divide("spend", conversions).alias("cpa")


def platform_roas(conversion_value: str = "platform_conversion_value") -> Column:
    """Return on ad spend, based on platform-reported conversion value."""
    return safe_divide(conversion_value, "spend").alias("platform_roas")


def attributed_roas(revenue: str = "revenue") -> Column:
    """Return on ad spend, based on revenue recorded by the shop."""
    return safe_divide(revenue, "spend").alias("attributed_roas")


def cac(customers: str = "new_customers") -> Column:
    """Customer acquisition cost: a channel's spend per customer it acquired."""
    return safe_divide("spend", customers).alias("cac")


def mer(revenue: str = "revenue", spend: str = "spend") -> Column:
    """Marketing efficiency ratio: total revenue, including unpaid channels, over total spend."""
    return safe_divide(revenue, spend).alias("mer")


def blended_cac() -> Column:
    """Total spend per new customer, across all channels."""
    return safe_divide("total_spend", "new_customers").alias("blended_cac")


def retention_rate() -> Column:
    """Share of a cohort that placed an order at a given cohort age."""
    return safe_divide("active_customers", "cohort_size").alias("retention_rate")


def cumulative_ltv_per_customer() -> Column:
    """Cumulative revenue divided by the original cohort size."""
    return safe_divide("cumulative_revenue", "cohort_size").alias(
        "cumulative_ltv_per_customer"
    )
