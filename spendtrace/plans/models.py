"""Staging models, marts, downstream reports, and the builds that publish them."""

from pyspark.sql import DataFrame, SparkSession

from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.jobs.build import RawTables, build_models
from spendtrace.jobs.catalog import publish_catalog
from spendtrace.jobs.quarantine import build_with_quarantine
from spendtrace.operators import customers, reports, staging
from spendtrace.plans.inputs import Inputs, StoredMarts
from spendtrace.session import create_literal_df
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.warehouse import (
    ANALYTICS,
    RAW,
    CatalogWarehouse,
    Warehouse,
    scratch_warehouse,
)


def stage_meta_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw Meta rows to the common ad schema."""
    return cast_decimals_to_double(
        staging.stage_meta_ads(Inputs(spark, data_dir).table("meta_ads_daily"))
    )


def stage_google_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw Google rows to the common ad schema, converting micros to currency units."""
    return cast_decimals_to_double(
        staging.stage_google_ads(Inputs(spark, data_dir).table("google_ads_daily"))
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw order columns, normalize the traffic source and map it to a channel."""
    return cast_decimals_to_double(Inputs(spark, data_dir).orders())


def ad_spend_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged rows of both ad platforms."""
    return cast_decimals_to_double(Inputs(spark, data_dir).ads())


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with a sequence number and the customer's acquisition channel, cohort and age."""
    return cast_decimals_to_double(
        customers.customer_orders(Inputs(spark, data_dir).orders())
    )


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order without ranking all of their orders."""
    return cast_decimals_to_double(
        customers.first_orders(Inputs(spark, data_dir).orders())
    )


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, with the number of versions loaded."""
    latest_df = Inputs(spark, data_dir).current_orders()
    return cast_decimals_to_double(latest_df.withColumnRenamed(LOADED_AT, "loaded_at"))


def dedupe_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each campaign-day, with the number of versions loaded."""
    latest_df = Inputs(spark, data_dir).current_campaign_days()
    return cast_decimals_to_double(latest_df.withColumnRenamed(LOADED_AT, "loaded_at"))


def channel_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize spend, platform-reported metrics and shop revenue per channel and day."""
    return cast_decimals_to_double(
        StoredMarts(spark, data_dir, warehouse).channel_daily()
    )


def blended_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize overall daily totals, with marketing efficiency ratio (MER) and blended CAC."""
    return cast_decimals_to_double(
        StoredMarts(spark, data_dir, warehouse).blended_daily()
    )


def cohort_ltv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize retention and LTV by first-order month, acquisition channel and cohort age."""
    return cast_decimals_to_double(StoredMarts(spark, data_dir, warehouse).cohort_ltv())


def monthly_mer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return monthly spend, revenue and MER from the materialized blended mart."""
    blended = StoredMarts(spark, data_dir, warehouse).blended_daily()
    return cast_decimals_to_double(reports.monthly_mer(blended))


def roas_comparison(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each platform's reported and shop-recorded ROAS, using the channel mart."""
    return reports.roas_comparison(
        StoredMarts(spark, data_dir, warehouse).channel_daily()
    )


def ltv_curve(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return LTV over the first six months by channel, from the materialized cohort mart."""
    return reports.ltv_curve(StoredMarts(spark, data_dir, warehouse).cohort_ltv())


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and validate the eight models, skipping those downstream of a failed check."""
    staged = RawTables.from_folder(spark, data_dir).views()
    return build_models(staged, warehouse or scratch_warehouse(spark)).summary


def quarantine_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and validate the eight models after quarantining rows that would fail staging."""
    raw_tables = RawTables.from_folder(spark, data_dir)
    build, quarantine_counts = build_with_quarantine(
        raw_tables, warehouse or scratch_warehouse(spark)
    )
    count_rows = [(model, quarantine_counts.get(model, 0)) for model in build.outcomes]
    counts_df = create_literal_df(
        spark, count_rows, "model string, quarantined_rows bigint"
    )
    return build.summary.join(counts_df, "model")


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    raw_namespace: str = RAW,
    model_namespace: str = ANALYTICS,
    location: str | None = None,
) -> DataFrame:
    """Publish the eight models in the session's catalog, and profile each of their columns."""
    raw_tables = RawTables.from_folder(spark, data_dir)
    return publish_catalog(
        raw_tables, CatalogWarehouse(spark, location), raw_namespace, model_namespace
    )
