"""Command-line interface. Exits with status 1 if a check fails or a strict load rejects input."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendtrace.jobs import load, refresh
from spendtrace.jobs.build import BuildResult, BuildFailedError, RawTables, build_models
from spendtrace.jobs.quarantine import build_with_quarantine
from spendtrace.plans import named_queries
from spendtrace.session import build_session
from spendtrace.sources.export_folder import read_export_folder
from spendtrace.sources.tables import MissingColumnsError, read_table
from spendtrace.sources.window import ReportingWindow
from spendtrace.storage.warehouse import (
    ANALYTICS,
    RAW,
    TARGETS,
    Warehouse,
    open_warehouse,
)
from spendtrace.streaming.sources import ChangedSourceError

_MAX_DISPLAY_ROWS = 40
_QUERY_OPTIONS = ("folder", "run_day", "model_path", "target", "location")


class UsageError(ValueError):
    """Raised when command-line options are invalid or incompatible."""


_EXPECTED_ERRORS = (
    BuildFailedError,
    ChangedSourceError,
    FileNotFoundError,
    MissingColumnsError,
    UsageError,
    load.RejectedInputError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except _EXPECTED_ERRORS as error:
        print(f"spendtrace: {error}", file=sys.stderr)
        return 1
    return 0


def _list_queries(options: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _run_query(options: Namespace) -> None:
    """Run a named query and show or write its result."""
    query = named_queries()[options.query]
    query_params = inspect.signature(query).parameters.keys()
    option_values = {name: getattr(options, name) for name in _QUERY_OPTIONS}
    if options.start or options.end:
        option_values["window"] = _parse_window(options)
    if "warehouse" in query_params and (options.target or options.location):
        option_values |= {
            "warehouse": _warehouse(options),
            "target": None,
            "location": None,
        }
    query_kwargs = {
        name: value for name, value in option_values.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - query_params:
        raise UsageError(f"{options.query} takes no {' or '.join(sorted(unsupported))}")
    result = query(build_session(), options.data, **query_kwargs)
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        _show(result)


def _load(options: Namespace) -> None:
    """Overwrite the raw tables from landed API responses and order exports."""
    landed = _read_landed_inputs(options)
    warehouse = _warehouse(options)
    window = _parse_window(options)
    _show(
        load.extract_and_load(
            landed, warehouse, window, options.raw_namespace, options.strict
        )
    )


def _load_orders(options: Namespace) -> None:
    """Overwrite only the raw orders table from export files and write a per-record audit log."""
    warehouse = _warehouse(options)
    audit_log = load.load_export_folder(
        options.path, warehouse, options.raw_namespace, options.strict
    )
    _show(
        audit_log.selectExpr("coalesce(reason, 'loaded') AS outcome")
        .groupBy("outcome")
        .count()
    )


def _build(options: Namespace) -> None:
    """Build the models from the raw tables and run data quality checks."""
    warehouse = _warehouse(options)
    if options.data:
        raw_tables = RawTables.from_folder(warehouse.spark, options.data)
    else:
        raw_tables = RawTables.from_warehouse(warehouse, options.raw_namespace)
    if options.quarantine:
        _finalize_build(build_with_quarantine(raw_tables, warehouse)[0])
    else:
        _finalize_build(build_models(raw_tables.views(), warehouse))


def _report(options: Namespace) -> None:
    """Rebuild the three reports from the stored marts and show them."""
    warehouse = _warehouse(options)
    required_marts = [mart for mart, _ in refresh.REPORT_SOURCES.values()]
    if missing := [
        mart for mart in required_marts if not warehouse.exists(ANALYTICS, mart)
    ]:
        raise FileNotFoundError(f"These marts haven't been built: {', '.join(missing)}")
    marts = {mart: warehouse.read(ANALYTICS, mart) for mart in required_marts}
    for name, report in refresh.write_reports(marts, warehouse).items():
        print(name)
        _show(report)


def _refresh(options: Namespace) -> None:
    """Run a full refresh: load, build, check and report."""
    landed = _read_landed_inputs(options)
    warehouse = _warehouse(options)
    window = _parse_window(options)
    build_result = refresh.full_refresh(
        landed, warehouse, window, options.raw_namespace, options.strict
    )
    _finalize_build(build_result)


def _read_landed_inputs(options: Namespace) -> load.DataFramesBySource:
    spark = build_session()
    if not options.orders_csv:
        return load.read_landed(spark, options.data)
    ads = {
        source: read_table(spark, options.data, source.landed_table)
        for source in (load.META, load.GOOGLE)
    }
    return {**ads, load.ORDERS: read_export_folder(spark, options.orders_csv)}


def _warehouse(options: Namespace) -> Warehouse:
    target = options.target or "parquet"
    if target == "parquet" and not options.location:
        raise UsageError("The parquet target needs --location")
    return open_warehouse(build_session(), target, options.location)


def _parse_window(options: Namespace) -> ReportingWindow:
    try:
        return ReportingWindow.of(options.start, options.end)
    except ValueError as error:
        raise UsageError(error) from None


def _finalize_build(build_result: BuildResult) -> None:
    _show(build_result.summary)
    build_result.raise_on_failure()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    input_parser = ArgumentParser(add_help=False)
    input_parser.add_argument("--data", required=True, help="folder of input tables")
    input_parser.add_argument(
        "--start",
        **date_kwargs,
        help="first ad day (default: 364 days before the last)",
    )
    input_parser.add_argument(
        "--end", **date_kwargs, help="last ad day (default: yesterday)"
    )

    load_parser = ArgumentParser(add_help=False, parents=[input_parser])
    load_parser.add_argument(
        "--orders-csv", help="take the orders from this CSV file or folder"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any rejected input"
    )

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--target", choices=TARGETS, help="kind of warehouse (default: parquet)"
    )
    warehouse_parser.add_argument("--location", help="folder of the warehouse")

    storage_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    storage_parser.add_argument(
        "--raw-namespace", default=RAW, help="namespace of the raw tables"
    )

    parser = ArgumentParser(prog="spendtrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("refresh", _refresh, load_parser, storage_parser)
    add_command("load", _load, load_parser, storage_parser)
    orders_parser = add_command("load-orders", _load_orders, storage_parser)
    orders_parser.add_argument(
        "path", help="an export file, or a folder whose every file is one"
    )
    orders_parser.add_argument(
        "--strict", action="store_true", help="fail on any rejected input"
    )
    build_parser = add_command("build", _build, storage_parser)
    build_parser.add_argument(
        "--data", help="take the raw tables from this folder of input tables"
    )
    build_parser.add_argument(
        "--quarantine", action="store_true", help="first set aside failing rows"
    )
    add_command("report", _report, storage_parser)
    add_command("list", _list_queries)
    run_parser = add_command("run", _run_query, input_parser, warehouse_parser)
    run_parser.add_argument("query", choices=named_queries(), metavar="query")
    run_parser.add_argument("--output", help="write the result to this new folder")
    run_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    run_parser.add_argument(
        "--folder", help="where an incremental or streaming job keeps its state"
    )
    run_parser.add_argument(
        "--model-path", help="where a fitted model is stored, as its next version"
    )
    run_parser.add_argument(
        "--run-day", **date_kwargs, help="the day to bring the report history up to"
    )
    return parser
