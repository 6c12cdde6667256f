"""End-to-end pipeline from landed payloads to persisted, validated marts and reports."""

from functools import partial

from pyspark.sql import DataFrame

from spendtrace.jobs.build import BuildResult, RawTables, build_models
from spendtrace.jobs.load import DataFramesBySource, Source, extract, load_raw_tables
from spendtrace.jobs.quarantine import keep_latest_complete_records
from spendtrace.operators import reports
from spendtrace.operators.quality import Models
from spendtrace.session import run_concurrently
from spendtrace.sources.window import ReportingWindow
from spendtrace.storage.scratch import Materializer, temporary_tables
from spendtrace.storage.warehouse import RAW, REPORTS, Warehouse

# Maps each report name to its source mart and the function that builds it.
REPORT_SOURCES = {
    "monthly_mer": ("blended_daily", reports.monthly_mer),
    "roas_comparison": ("channel_daily", reports.roas_comparison),
    "ltv_curve": ("cohort_ltv", reports.ltv_curve),
}


def full_refresh(
    landed_dfs: DataFramesBySource,
    warehouse: Warehouse,
    window: ReportingWindow | None = None,
    raw_namespace: str = RAW,
    strict: bool = False,
) -> BuildResult:
    """Load the latest complete version of each landed record, then build the models and reports.

    Every step overwrites its tables based only on the payloads, so an interrupted run is safe to
    rerun. A report whose mart was skipped is left unchanged. Each retained record is written twice:
    to temporary storage after parsing, which the job cleans up, and then to its raw table.
    """
    window = window or ReportingWindow.of()

    def extract_and_deduplicate(
        source: Source, materializer: Materializer
    ) -> DataFrame:
        records_df = extract(
            source, landed_dfs[source], warehouse, window, strict, materializer
        )
        return keep_latest_complete_records(source, records_df, warehouse, materializer)

    with temporary_tables(warehouse.spark) as materializer:
        records_by_source = run_concurrently(
            warehouse.spark,
            {s: partial(extract_and_deduplicate, s, materializer) for s in landed_dfs},
        )
        load_raw_tables(records_by_source, warehouse, raw_namespace)
    build_result = build_models(
        RawTables.from_warehouse(warehouse, raw_namespace).views(), warehouse
    )
    write_reports(build_result.built(), warehouse)
    return build_result


def write_reports(marts: Models, warehouse: Warehouse) -> Models:
    """Overwrite the `reports.<name>` table for each report whose source mart is in `marts`."""
    tables = {
        name: build_report(marts[mart])
        for name, (mart, build_report) in REPORT_SOURCES.items()
        if mart in marts
    }
    return warehouse.replace_all(REPORTS, tables)
