"""Channel performance over time, and models of the impact of ad spend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrace.estimation import (
    forecast,
    holdouts,
    link_sources,
    media_mix,
    source_suggestions,
)
from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.jobs.remap import remap_channels, source_verdicts
from spendtrace.operators import refunds, sketches, trends
from spendtrace.plans.inputs import Inputs, StoredMarts
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.warehouse import Warehouse, scratch_warehouse

# Default start date for `revenue_forecast`.
FORECAST_FROM = date(2025, 12, 4)


def channel_rolling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 28-day ROAS and CAC per channel and day."""
    return cast_decimals_to_double(
        trends.rolling_efficiency(StoredMarts(spark, data_dir).channel_daily())
    )


def channel_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals and growth by week, month, quarter and year, per channel and overall."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(trends.period_rollup(inputs.ads(), inputs.orders()))


def platform_overclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ad platform's monthly over-attribution relative to the shop's records."""
    return cast_decimals_to_double(
        trends.platform_overclaim(Inputs(spark, data_dir).spend_and_sales())
    )


def first_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue by order channel with revenue by acquisition channel."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        trends.first_touch_revenue(inputs.ads(), inputs.orders())
    )


def refund_adjusted_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ROAS per channel, with refunds attributed to the original sales."""
    inputs = Inputs(spark, data_dir)
    ads = inputs.current_campaign_days()
    orders = inputs.orders(LOADED_AT)
    return cast_decimals_to_double(refunds.refund_adjusted_roas(ads, orders))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over the trailing 7, 28 and 90 days, per channel and overall."""
    return sketches.rolling_customers(Inputs(spark, data_dir).orders())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month and channel."""
    return sketches.order_value_quantiles(Inputs(spark, data_dir).orders())


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of channels."""
    return sketches.channel_overlap(Inputs(spark, data_dir).orders())


def marketing_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's marginal CAC from daily totals and adstocked spend."""
    return media_mix.marketing_mix(Inputs(spark, data_dir).channel_days())


def channel_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's incremental orders from its pauses and budget changes."""
    return media_mix.incrementality(Inputs(spark, data_dir).spend_and_sales())


def holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental orders and revenue per holdout experiment, with standard errors."""
    inputs = Inputs(spark, data_dir)
    return holdouts.compute_holdout_lift(
        inputs.table("holdout_members"), inputs.current_orders()
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast four weeks of daily revenue per channel, alongside a baseline and actuals."""
    return cast_decimals_to_double(
        forecast.forecast_revenue(Inputs(spark, data_dir).orders(), first_day)
    )


def utm_channel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a channel for each unmapped traffic source from its spelling and campaign tags."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        source_suggestions.suggest_channels(inputs.orders(), inputs.sessions())
    )


def link_source_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each short-link source's channel from review labels, and flag suspect labels."""
    inputs = Inputs(spark, data_dir)
    verdicts = source_verdicts(inputs.table("source_reviews"))
    return link_sources.predict_link_source_channels(
        inputs.table("link_clicks"), inputs.ads(), verdicts
    )


def channel_remap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the marts with reviewed source mappings, and report the CAC and ROAS changes."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.ads(), inputs.orders(), inputs.table("source_reviews")
    return cast_decimals_to_double(
        remap_channels(*tables, warehouse or scratch_warehouse(spark))
    )
