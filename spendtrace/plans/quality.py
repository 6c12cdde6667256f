"""Data quality checks for the staging models and marts, and audits of the inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.jobs.build import RawTables
from spendtrace.operators import quality, reconciliation
from spendtrace.operators.channel_marts import ad_totals, blended_daily
from spendtrace.operators.cohorts import cohort_ltv
from spendtrace.plans.inputs import Inputs, StoredMarts
from spendtrace.session import run_concurrently
from spendtrace.sources.landed import get_accepted_records
from spendtrace.sources.order_exports import parse_order_exports
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.warehouse import Warehouse


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 22 data quality checks and return the result of each."""
    actions = {
        "models": partial(_build_checked_models, spark, data_dir),
        "totals": partial(quality.order_totals, Inputs(spark, data_dir).orders()),
    }
    models, totals = run_concurrently(spark, actions).values()
    return quality.quality_suite({**models, **totals})


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate a model's grain, such as duplicate campaign-days and orders."""
    return quality.find_duplicate_keys(_build_checked_models(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null in a required column, with enough context to trace them."""
    return quality.find_incomplete_rows(_build_checked_models(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each channel in the staged orders and the channel mart against the accepted values."""
    inputs = Inputs(spark, data_dir)
    models = {"stage_orders": inputs.orders(), "channel_daily": inputs.channel_days()}
    return quality.channel_values(models)


def check_non_negative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel-days with negative total spend."""
    return cast_decimals_to_double(
        quality.find_negative_spend(ad_totals(Inputs(spark, data_dir).ads()))
    )


def check_revenue_reconciles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile staged revenue with the materialized channel mart."""
    marts = StoredMarts(spark, data_dir, warehouse)
    return cast_decimals_to_double(
        quality.reconcile_revenue(marts.inputs.orders(), marts.channel_daily())
    )


def check_ltv_non_decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cohort ages at which cumulative LTV decreases."""
    return cast_decimals_to_double(
        quality.find_decreasing_ltv(cohort_ltv(Inputs(spark, data_dir).orders()))
    )


def unmapped_utm_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic sources that fall under channel 'other', with their orders and revenue."""
    return cast_decimals_to_double(
        quality.find_unmapped_sources(Inputs(spark, data_dir).orders())
    )


def utm_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw traffic source in the orders to its normalized value and channel."""
    return quality.source_mapping(Inputs(spark, data_dir).table("shop_orders"))


def export_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in the shop's exports that are missing or mismatched in the warehouse."""
    inputs = Inputs(spark, data_dir)
    records = get_accepted_records(
        parse_order_exports(inputs.table("order_export_files"))
    )
    return cast_decimals_to_double(
        reconciliation.export_discrepancies(records, inputs.current_orders())
    )


def creative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each campaign's monthly spend is covered by creative-level data."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.current_campaign_days(), inputs.creative_days()
    return cast_decimals_to_double(reconciliation.creative_coverage(*tables))


def claim_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of each platform's restatements and the days until its metrics are final."""
    return cast_decimals_to_double(
        reconciliation.conversion_restatements(Inputs(spark, data_dir).ads(LOADED_AT))
    )


def _build_checked_models(spark: SparkSession, data_dir: str) -> quality.Models:
    """Build the models to validate, materializing the two expensive marts reused across checks."""
    marts = StoredMarts(spark, data_dir)
    builders = {"channel_daily": marts.channel_daily, "cohort_ltv": marts.cohort_ltv}
    materialized = run_concurrently(spark, builders)
    staged = RawTables.from_folder(spark, data_dir).staged()
    return {
        **staged,
        **materialized,
        "blended_daily": blended_daily(materialized["channel_daily"]),
    }
