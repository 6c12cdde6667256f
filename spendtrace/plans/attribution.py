"""Queries for visitor journeys and for attributing orders to web sessions."""

from pyspark.sql import DataFrame, SparkSession

from spendtrace.estimation import channel_credit
from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.operators import attribution, journeys, paths, sketches, versions
from spendtrace.plans.inputs import Inputs
from spendtrace.sources.tables import LOADED_AT


def visitor_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each visitor's sessions into journeys ending in a checkout or an inactivity timeout."""
    return journeys.visitor_journeys(Inputs(spark, data_dir).touches())


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 channel sequences that most often end in a checkout."""
    return paths.conversion_paths(Inputs(spark, data_dir).touches())


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders and revenue to contributing channels using five attribution models."""
    inputs = Inputs(spark, data_dir)
    orders = versions.current_revenue(inputs.orders(LOADED_AT))
    return attribution.multi_touch_attribution(orders, inputs.touches())


def last_paid_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's latest paid session in the prior 30 days, on any device."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        attribution.last_paid_touch(inputs.current_orders(), inputs.sessions())
    )


def campaign_attributed_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare platform and attributed ROAS per campaign, showing spend with no attributed order."""
    inputs = Inputs(spark, data_dir)
    campaign_roas = attribution.campaign_attributed_roas(
        inputs.current_campaign_days(), inputs.current_orders(), inputs.sessions()
    )
    return cast_decimals_to_double(campaign_roas)


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the journey conversion rate to channels using Shapley values."""
    return channel_credit.compute_shapley_attribution(Inputs(spark, data_dir).touches())


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels using Markov chain removal effects."""
    return channel_credit.compute_markov_attribution(Inputs(spark, data_dir).sessions())


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with a disproportionate share of a month's sessions, such as crawlers."""
    return sketches.heavy_visitors(Inputs(spark, data_dir).sessions())
