"""Cohorts, retention, customer value, and customer-level predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrace.estimation import bootstrap, first_order_models, segments
from spendtrace.estimation.first_order_models import TimeSplit
from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.operators import cohorts, customer_value, households, retention
from spendtrace.plans.inputs import Inputs, StoredMarts
from spendtrace.storage.scratch import scratch_folder
from spendtrace.storage.warehouse import Warehouse

# Default splits. The test sets' 90-day and 180-day label windows close by the end of 2025.
PROPENSITY_SPLIT = TimeSplit(test_from=date(2025, 4, 1), score_from=date(2025, 10, 1))
VALUE_SPLIT = TimeSplit(test_from=date(2025, 1, 1), score_from=date(2025, 7, 1))


def cohort_ltv_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort mart on a month spine, forward-filling LTV through inactive months."""
    return cast_decimals_to_double(
        cohorts.cohort_ltv_dense(StoredMarts(spark, data_dir).cohort_ltv())
    )


def cac_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paid cohort's LTV with its CAC, and find its payback month."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        cohorts.cac_payback(cohorts.cohort_ltv(inputs.orders()), inputs.ads())
    )


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention by acquisition channel."""
    return cohorts.weekly_retention(Inputs(spark, data_dir).orders())


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month and acquisition channel."""
    return retention.growth_accounting(Inputs(spark, data_dir).orders())


def second_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second order per channel, accounting for right-censored customers."""
    return retention.second_order_survival(Inputs(spark, data_dir).orders())


def repeat_channel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel transitions between customers' consecutive orders."""
    return cast_decimals_to_double(
        retention.repeat_channel_flows(Inputs(spark, data_dir).orders())
    )


def customer_lifetime(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize one row per customer: acquisition, orders, refunds, revenue and order cadence."""
    marts = StoredMarts(spark, data_dir, warehouse)
    lifetime_df = customer_value.customer_lifetime(marts.inputs.orders())
    return cast_decimals_to_double(marts.store("customer_lifetime", lifetime_df))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customer_value.customer_rfm(Inputs(spark, data_dir).orders())
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each customer lifetime revenue decile by acquisition channel."""
    return cast_decimals_to_double(
        customer_value.revenue_concentration(Inputs(spark, data_dir).orders())
    )


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into households based on shared devices."""
    inputs = Inputs(spark, data_dir)
    return households.customer_households(inputs.orders(), inputs.sessions())


def household_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CAC, counting each household as one new customer."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        households.household_cac(inputs.ads(), inputs.orders(), inputs.sessions())
    )


def ltv_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 180-day LTV per acquisition channel, with bootstrap confidence intervals."""
    return bootstrap.bootstrap_ltv_intervals(Inputs(spark, data_dir).orders())


def repeat_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    split: TimeSplit = PROPENSITY_SPLIT,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each customer's 90-day repeat purchase probability from their first order."""
    orders = Inputs(spark, data_dir).orders()
    model_path = model_path or scratch_folder(spark, "model")
    return first_order_models.repeat_propensity(orders, split, model_path)


def customer_value_prediction(
    spark: SparkSession,
    data_dir: str,
    split: TimeSplit = VALUE_SPLIT,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each customer's 180-day revenue from their first order."""
    orders = Inputs(spark, data_dir).orders()
    model_path = model_path or scratch_folder(spark, "model")
    return cast_decimals_to_double(
        first_order_models.value_prediction(orders, split, model_path)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    customers = customer_value.rfm_measures(Inputs(spark, data_dir).orders())
    model = segments.fit_segments(customers)
    model.save(spark, model_path or scratch_folder(spark, "model"))
    return cast_decimals_to_double(model.assign(customers))
