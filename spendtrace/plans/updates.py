"""Incremental and streaming jobs, each run over a data directory's full history.

Each job processes its source tables in micro-batches and returns the final stored result. Its
tables and checkpoint are written to `folder`, which defaults to a new scratch directory. Rerunning
with the same folder resumes from the checkpoint and processes only new data.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendtrace.functions.amounts import cast_decimals_to_double
from spendtrace.incremental import backfill, report_history
from spendtrace.incremental.job import IncrementalJob
from spendtrace.incremental.marts import IncrementalChannelMarts, IncrementalCohortMart
from spendtrace.incremental.versioned import StoredCampaignDays, StoredOrders
from spendtrace.operators.cohorts import AGE_COLUMN
from spendtrace.plans.inputs import Inputs
from spendtrace.session import run_concurrently
from spendtrace.sources.tables import LOADED_AT
from spendtrace.sources.window import ReportingWindow
from spendtrace.storage.scratch import scratch_folder
from spendtrace.streaming import aggregates, landing, retracting
from spendtrace.streaming.runner import run_available_now
from spendtrace.streaming.sources import replay_table

# Default date range reloaded by `ad_window_backfill`.
BACKFILL_WINDOW = ReportingWindow(date(2025, 10, 15), date(2025, 12, 31))

_LANDED_ADS = ("meta_insight_pages", "google_ads_batches")
_RAW_ADS = ("meta_ads_daily", "google_ads_daily")

Folder = str | None


def order_changes_merge(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into the stored orders."""
    job = StoredOrders(spark, folder)
    job.initialise(Inputs(spark, data_dir).current_orders())
    return _replay_tables(job, data_dir, "order_changes")


def acquisition_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose acquisition date or channel is restated by the order change feed."""
    inputs = Inputs(spark, data_dir)
    job = StoredOrders(spark)
    job.initialise(inputs.current_orders())
    job.apply(1, *job.prepare(inputs.table("order_changes")))
    return job.acquisition_restatements(1)


def ad_restatement_upsert(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Upsert new and restated records into the stored campaign-days."""
    job = StoredCampaignDays(spark, folder)
    job.initialise(Inputs(spark, data_dir).current_campaign_days())
    return _replay_tables(job, data_dir, *_LANDED_ADS)


def ad_window_backfill(
    spark: SparkSession,
    data_dir: str,
    window: ReportingWindow = BACKFILL_WINDOW,
    folder: Folder = None,
) -> DataFrame:
    """Backfill a date range from newly landed payloads, and return the stored ad table."""
    inputs = Inputs(spark, data_dir)
    table = backfill.get_ad_table(spark, folder or scratch_folder(spark, "ads"))
    if not table.exists():
        backfill.overwrite_ads(table, inputs.ads())
    backfill.backfill_window(table, *map(inputs.table, _LANDED_ADS), window)
    return cast_decimals_to_double(table.read())


def incremental_channel_daily(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Apply ad restatements and order changes to the channel mart, and return rows with a date."""
    inputs = Inputs(spark, data_dir)
    job = IncrementalChannelMarts(spark, folder)
    job.initialise(inputs.current_campaign_days(), inputs.current_orders())
    return _replay_tables(job, data_dir, *_LANDED_ADS, "order_changes").filter(
        "date_day IS NOT NULL"
    )


def incremental_cohort_ltv(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Apply order changes to the cohort mart, and return rows with a non-null cohort age."""
    job = IncrementalCohortMart(spark, folder)
    job.initialise(Inputs(spark, data_dir).current_orders())
    return _replay_tables(job, data_dir, "order_changes").filter(
        f"{AGE_COLUMN} IS NOT NULL"
    )


def scheduled_report_history(
    spark: SparkSession,
    data_dir: str,
    run_day: date | None = None,
    folder: Folder = None,
) -> DataFrame:
    """Snapshot the monthly report as of each daily load, up to `run_day` or the latest load."""
    inputs = Inputs(spark, data_dir)
    history = report_history.get_history_table(
        spark, folder or scratch_folder(spark, "history")
    )
    report_history.update_history(
        history, inputs.ads(LOADED_AT), inputs.orders(LOADED_AT), run_day
    )
    return cast_decimals_to_double(history.read())


def stream_ad_landing(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Stream landed responses from both platforms, keeping the latest record per campaign-day."""
    return _replay_tables(landing.AdLanding(spark, folder), data_dir, *_LANDED_ADS)


def stream_order_exports(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Ingest each order export exactly once, and return a per-file ingestion log."""
    return _replay_tables(
        landing.OrderExportLanding(spark, folder), data_dir, "order_export_files"
    )


def stream_order_changes(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Maintain daily orders and revenue per channel as orders are inserted, updated and deleted."""
    job = retracting.LiveOrderTotals(spark, folder)
    job.initialise(Inputs(spark, data_dir).current_orders())
    return _replay_tables(job, data_dir, "order_changes")


def stream_channel_daily(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Maintain the channel mart from raw ad and order streams, and return rows with a date."""
    job = retracting.LiveChannelMarts(spark, folder)
    return _replay_tables(job, data_dir, *_RAW_ADS, "shop_orders").filter(
        "date_day IS NOT NULL"
    )


def stream_order_quality(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Monitor orders for nulls, duplicates, unmapped sources and late arrivals, per load date."""
    return _replay_tables(
        retracting.OrderQualityMonitor(spark, folder), data_dir, "shop_orders"
    )


def stream_checkout_match(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Check whether each web checkout's order reached the warehouse within three days."""
    return _replay_tables(
        retracting.CheckoutMatch(spark, folder), data_dir, "web_sessions", "shop_orders"
    )


def stream_first_touch(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Maintain each customer's acquisition channel and lifetime revenue from the order stream."""
    return _replay_tables(aggregates.FirstTouch(spark, folder), data_dir, "shop_orders")


def stream_campaign_pacing(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Compute each campaign's spend and platform-reported ROAS over sliding seven-day windows."""
    return _replay_tables(aggregates.CampaignPacing(spark, folder), data_dir, *_RAW_ADS)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, folder: Folder = None
) -> DataFrame:
    """Count visits and checkouts per hour and channel, handling duplicate and late sessions."""
    return _replay_tables(
        aggregates.HourlyTraffic(spark, folder), data_dir, "web_sessions"
    )


def _replay_tables(job: IncrementalJob, data_dir: str, *tables: str) -> DataFrame:
    stream_factories = {
        t: partial(replay_table, job.spark, data_dir, t, job.folder) for t in tables
    }
    return cast_decimals_to_double(
        run_available_now(job, *run_concurrently(job.spark, stream_factories).values())
    )
