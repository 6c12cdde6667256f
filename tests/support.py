"""Helpers for building test tables and comparing results with SQL or Python reference output."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendtrace.operators.staging import stage_orders
from spendtrace.plans import named_queries
from spendtrace.plans.definitions import definition
from spendtrace.session import create_literal_df
from spendtrace.sources.tables import RAW_ORDERS, SCHEMAS, table_path

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}
STREAMED_QUERIES = [
    "order_changes_merge",
    "ad_restatement_upsert",
    *(name for name in named_queries() if name.startswith(("incremental_", "stream_"))),
]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def ad(
    day, campaign="c", spend=1.0, name="Name", value=0.0, loaded="2026-05-01"
) -> tuple:
    """Build a raw Meta Ads row."""
    return day, campaign, name, spend, 100, 10, 1.0, value, parse_utc(loaded)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def create_staged_orders_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create staged orders from (order ID, customer ID, date string, revenue, source) rows."""
    return stage_orders(create_literal_df(spark, rows, RAW_ORDERS))


def evaluate_expression(
    spark: SparkSession, expression: Column | str, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression for each value, supplied as column `x` of the given type."""
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    select = df.selectExpr if isinstance(expression, str) else df.select
    return [result for (result,) in collect_rows(select(expression))]


def write_rows(path: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file with the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_uncommitted(df: DataFrame, output_dir: Path | str) -> None:
    """Simulate an interrupted write by creating a data file without a commit marker."""
    Path(output_dir).mkdir(parents=True)
    pq.write_table(df.toArrow(), Path(output_dir) / "part-0.parquet")


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_sql_definition(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(definition(name))


def query_definition_result(data_dir: str, query: str, about: str) -> list[tuple]:
    """Run a query with the SQL definition named by `about` as a CTE and return its rows."""
    return collect_rows(
        connect_duckdb(data_dir).sql(f"WITH {about} AS ({definition(about)}) {query}")
    )


def collect_rows(result) -> list[tuple]:
    """Convert a Spark result, DuckDB result or list of rows to tuples of normalized values."""
    if isinstance(result, DataFrame):
        result = zip(
            *(column.to_pylist() for column in result.toArrow().columns), strict=True
        )
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.fetchall()
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, including duplicates, comparing floats to nine significant digits."""
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert is_equal, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that both tables have the same column names, types and rows."""
    types = [
        SPARK_TYPE_NAMES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(actual, expected)


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _values_equal(a, b) -> bool:
    if None not in (a, b) and (isinstance(a, float) or isinstance(b, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
