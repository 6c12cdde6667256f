"""Extract records from landed payloads and load them into the warehouse's raw tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendtrace.functions.amounts import ONE_MICRO, overflow_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.functions.frames import union_all
from spendtrace.session import run_concurrently
from spendtrace.sources import tables
from spendtrace.sources.export_folder import read_export_folder
from spendtrace.sources.google_batches import parse_google_batches
from spendtrace.sources.landed import get_accepted_records, get_rejected_records
from spendtrace.sources.meta_pages import parse_meta_pages
from spendtrace.sources.order_exports import (
    REQUIRED_COLUMNS,
    header_report,
    parse_order_exports,
)
from spendtrace.sources.tables import (
    LOADED_AT,
    conform_to_schema,
    read_table,
    with_loaded_at,
)
from spendtrace.sources.window import ReportingWindow
from spendtrace.storage.scratch import Materializer, materialize, temporary_tables
from spendtrace.storage.warehouse import QUARANTINE, RAW, Warehouse


@dataclass(frozen=True)
class Source:
    """Configuration for one type of landed payload and its target raw table."""

    landed_table: str
    # The landed table's column that corresponds to `landing_id`.
    payload_id: str
    parse: Callable[[DataFrame], DataFrame]
    raw_table: str
    raw_schema: str
    day: str
    # SQL expression for the raw table's monetary amount, in major currency units.
    amount: str
    # Whether the reporting window applies.
    windowed: bool
    # The deduplication key, and any other columns that must not be null.
    key: tuple[str, ...]
    required: tuple[str, ...] = ()


META = Source(
    landed_table="meta_insight_pages",
    payload_id="page_id",
    parse=parse_meta_pages,
    raw_table="meta_ads_daily",
    raw_schema=tables.RAW_META_ADS,
    day="date_start",
    amount="spend",
    windowed=True,
    key=("date_start", "campaign_id"),
)
GOOGLE = Source(
    landed_table="google_ads_batches",
    payload_id="batch_id",
    parse=parse_google_batches,
    raw_table="google_ads_daily",
    raw_schema=tables.RAW_GOOGLE_ADS,
    day="segments_date",
    amount=f"cost_micros * {ONE_MICRO}",
    windowed=True,
    key=("segments_date", "campaign_id"),
)
ORDERS = Source(
    landed_table="order_export_files",
    payload_id="file_id",
    parse=parse_order_exports,
    raw_table="orders",
    raw_schema=tables.RAW_ORDERS,
    day="order_date",
    amount="revenue",
    windowed=False,
    key=("order_id",),
    required=("customer_id", "order_date"),
)
SOURCES = (META, GOOGLE, ORDERS)

# Maps each source to its landed payloads, parsed records or raw table, depending on the step.
DataFramesBySource = Mapping[Source, DataFrame]


class RejectedInputError(ValueError):
    """Raised when an extract rejects input in strict mode."""


def read_landed(spark: SparkSession, data_dir: str) -> DataFramesBySource:
    """Read the three landed tables from a data folder."""
    return {
        source: read_table(spark, data_dir, source.landed_table) for source in SOURCES
    }


def extract(
    source: Source,
    payloads: DataFrame,
    warehouse: Warehouse,
    window: ReportingWindow | None = None,
    strict: bool = False,
    hold: Materializer = materialize,
) -> DataFrame:
    """Parse the payloads once, quarantine the rejects, and return the accepted records.

    Ad records outside the window, by default the year up to yesterday, are filtered out. Rejects
    overwrite the `quarantine.<landed table>` table; if `strict`, any reject then fails the run.
    """
    parsed_df = source.parse(payloads)
    if source.windowed:
        in_window = (window or ReportingWindow.of()).covers(source.day)
        parsed_df = parsed_df.filter(parsed_df["reason"].isNotNull() | in_window)
    records_df = hold(parsed_df, source.raw_table)
    rejected_df = warehouse.replace(
        QUARANTINE, source.landed_table, get_rejected_records(records_df)
    )
    if strict:
        _fail_on_rejects(source, payloads, rejected_df)
    return get_accepted_records(records_df)


def quarantine_rejects(
    landed_dfs: DataFramesBySource, warehouse: Warehouse
) -> DataFrame:
    """Overwrite `quarantine.landing_rejects` with all rejects, without loading the raw tables."""
    rejected_df = union_all(
        get_rejected_records(source.parse(payloads))
        for source, payloads in landed_dfs.items()
    )
    return warehouse.replace(QUARANTINE, "landing_rejects", rejected_df)


def load_raw_tables(
    records_by_source: DataFramesBySource,
    warehouse: Warehouse,
    namespace: str = RAW,
    loaded_at: datetime | None = None,
) -> DataFramesBySource:
    """Overwrite each source's raw table with its records, all with the same load timestamp."""
    loaded_at = loaded_at or datetime.now(UTC)
    timestamped_dfs = {
        source.raw_table: with_loaded_at(
            conform_to_schema(df, source.raw_schema), loaded_at
        )
        for source, df in records_by_source.items()
    }
    raw_dfs = warehouse.replace_all(namespace, timestamped_dfs)
    return {source: raw_dfs[source.raw_table] for source in records_by_source}


def extract_and_load(
    landed_dfs: DataFramesBySource,
    warehouse: Warehouse,
    window: ReportingWindow | None = None,
    namespace: str = RAW,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw tables with the accepted records, and return a summary of each table.

    All extracts finish before any raw table is written, so a failed extract leaves them unchanged.
    """
    window = window or ReportingWindow.of()
    with temporary_tables(warehouse.spark) as materializer:
        extract_tasks = {
            source: partial(
                extract, source, payloads, warehouse, window, strict, materializer
            )
            for source, payloads in landed_dfs.items()
        }
        raw_dfs = load_raw_tables(
            run_concurrently(warehouse.spark, extract_tasks), warehouse, namespace
        )
    return describe_raw_tables(raw_dfs)


def load_export_folder(
    path: str, warehouse: Warehouse, namespace: str = RAW, strict: bool = False
) -> DataFrame:
    """Overwrite the raw orders from one file or all files under a folder, and write an audit table.

    Returns the `<namespace>.orders_ledger` table, with a row for each accepted record, rejected
    record and rejected file. The stored orders are left unchanged if no file is found, a write
    fails, or any input is rejected in `strict` mode.
    """
    files_df = read_export_folder(warehouse.spark, path)
    with temporary_tables(warehouse.spark) as materializer:
        records_df = materializer(parse_order_exports(files_df, "file_name"), "records")
        rejected_df = warehouse.replace(
            QUARANTINE, ORDERS.landed_table, get_rejected_records(records_df)
        )
        if strict:
            _fail_on_rejects(ORDERS, files_df, rejected_df)
        load_raw_tables(
            {ORDERS: get_accepted_records(records_df)}, warehouse, namespace
        )
        loaded_exprs = (
            f"if(reason IS NULL, {name}, NULL) AS {name}" for name in REQUIRED_COLUMNS
        )
        ledger_df = records_df.selectExpr(
            "file_name AS path", "record_number", "reason", *loaded_exprs
        )
        return warehouse.replace(namespace, "orders_ledger", ledger_df)


def describe_raw_tables(raw_dfs: DataFramesBySource) -> DataFrame:
    """Return each raw table's row count, date range, total amount and number of distinct loads."""
    return union_all(
        df.agg(
            *exprs(
                table_name=f"'{source.raw_table}'",
                row_count="count(*)",
                first_day=f"min(date({source.day}))",
                last_day=f"max(date({source.day}))",
            ),
            *overflow_safe_sums(amount=source.amount),
            *exprs(load_stamps=f"count(DISTINCT {LOADED_AT})"),
        )
        for source, df in raw_dfs.items()
    )


def _fail_on_rejects(
    source: Source, payloads: DataFrame, rejected_df: DataFrame
) -> None:
    first_reject = rejected_df.orderBy("record_number", "landing_id").first()
    if first_reject is None:
        return
    payload_df = payloads.filter(f"{source.payload_id} = {first_reject.landing_id}")
    location = f"{source.payload_id} {first_reject.landing_id}"
    if "file_name" in payload_df.columns:
        location = f"{payload_df.select('file_name').first().file_name} ({location})"
    error_detail = (
        f"{location}, record {first_reject.record_number}: {first_reject.reason}"
    )
    if first_reject.reason == "missing_columns":
        error_detail += f" ({header_report(payload_df).first().missing_columns})"
    raise RejectedInputError(
        f"{rejected_df.count()} rejects in {QUARANTINE}.{source.landed_table}, such as {error_detail}"
    )
