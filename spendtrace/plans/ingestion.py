"""Ingestion of landed API responses and export files into raw tables and downstream marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.jobs import load, refresh
from spendtrace.sources.order_exports import header_report
from spendtrace.sources.tables import conform_to_schema, read_table
from spendtrace.sources.window import ReportingWindow
from spendtrace.storage.warehouse import (
    RAW,
    Warehouse,
    open_warehouse,
    scratch_warehouse,
)

# Default reporting window for ad data.
REPORTING_YEAR = ReportingWindow(date(2025, 1, 1), date(2025, 12, 31))


def meta_insights_extract(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = REPORTING_YEAR,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract raw campaign-day rows from landed Meta pages, quarantining rejects."""
    return _extract(load.META, spark, data_dir, window, warehouse, strict)


def google_ads_extract(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = REPORTING_YEAR,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract raw campaign-day rows from landed Google batches, quarantining rejects."""
    return _extract(load.GOOGLE, spark, data_dir, window, warehouse, strict)


def orders_csv_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract raw orders from landed CSV exports of any layout, quarantining rejects."""
    return _extract(load.ORDERS, spark, data_dir, None, warehouse, strict)


def export_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order export's header against the required columns before loading."""
    return header_report(read_table(spark, data_dir, load.ORDERS.landed_table))


def landing_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine and return every rejected page, file and record, with its rejection reason."""
    landed = load.read_landed(spark, data_dir)
    return load.quarantine_rejects(landed, warehouse or scratch_warehouse(spark))


def extract_and_load(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = REPORTING_YEAR,
    namespace: str = RAW,
    target: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Overwrite the three raw tables from the landed payloads, and return a load summary."""
    warehouse = _warehouse(spark, target, location)
    landed = load.read_landed(spark, data_dir)
    return cast_decimals_to_double(
        load.extract_and_load(landed, warehouse, window, namespace)
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = REPORTING_YEAR,
    target: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Rebuild the whole warehouse from the landed payloads, and return its channel mart."""
    warehouse = _warehouse(spark, target, location)
    build = refresh.full_refresh(load.read_landed(spark, data_dir), warehouse, window)
    if "channel_daily" not in build.built():
        build.raise_on_failure()
    return cast_decimals_to_double(build.built()["channel_daily"])


def _warehouse(spark: SparkSession, target: str, location: str | None) -> Warehouse:
    """Open a warehouse, defaulting to scratch space for Parquet or to a catalog's own location."""
    if target == "parquet" and not location:
        return scratch_warehouse(spark)
    return open_warehouse(spark, target, location)


def _extract(
    source: load.Source,
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow | None,
    warehouse: Warehouse | None,
    strict: bool,
) -> DataFrame:
    payloads = read_table(spark, data_dir, source.landed_table)
    records = load.extract(
        source, payloads, warehouse or scratch_warehouse(spark), window, strict
    )
    with_payload_id = records.withColumnRenamed("landing_id", source.payload_id)
    return conform_to_schema(
        with_payload_id, f"{source.payload_id} bigint, {source.raw_schema}"
    )
