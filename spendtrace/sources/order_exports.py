"""Parse the shop's CSV exports into order records. The column layout can vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, expr, lit, size

from spendtrace.functions.amounts import parse_number
from spendtrace.functions.columns import to_sql_literals
from spendtrace.functions.csv_text import csv_fields, csv_header, csv_records, unquote
from spendtrace.functions.dates import parse_local_date
from spendtrace.functions.frames import block_filter_pushdown
from spendtrace.sources.landed import LANDING_COLUMNS, explode_records

REQUIRED_COLUMNS = ("order_id", "customer_id", "order_date", "revenue", "utm_source")

# Strings that spreadsheets and data tools use for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MISSING_COLUMNS = f"array_except(array({to_sql_literals(REQUIRED_COLUMNS)}), header)"
_EXTRA_COLUMNS = f"array_except(header, array({to_sql_literals(REQUIRED_COLUMNS)}, ''))"
_REJECTION_REASON = """
    CASE WHEN record_number = 0 THEN 'missing_columns'
         WHEN size(fields) > width THEN 'surplus_fields'
         WHEN order_date IS NOT NULL AND parsed_date IS NULL THEN 'bad_date'
         WHEN revenue IS NOT NULL AND parsed_revenue IS NULL THEN 'bad_number' END
"""


def header_report(files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, and whether its header is accepted."""
    return files.withColumn("header", csv_header("content")).selectExpr(
        "file_id",
        f"array_join(sort_array({_MISSING_COLUMNS}), ',') AS missing_columns",
        f"array_join(sort_array({_EXTRA_COLUMNS}), ',') AS extra_columns",
        f"size({_MISSING_COLUMNS}) = 0 AS accepted",
    )


def has_required_columns(content: str) -> Column:
    """Check whether the CSV header contains every required column."""
    return size(array_except(lit(list(REQUIRED_COLUMNS)), csv_header(content))) == 0


def parse_order_exports(files: DataFrame, *carry: str) -> DataFrame:
    """Parse export files into one row per CSV record; see `spendtrace.sources.landed`.

    IDs and the traffic source stay as strings to preserve leading zeros. If an input row is a file
    split, its record numbers are offset by `records_before`. `carry` lists input columns to pass
    through to the output.
    """
    record_offset = "records_before" if "records_before" in files.columns else "0"
    raw_fields = {
        name: unquote(f"get(fields, {name}_place)") for name in REQUIRED_COLUMNS
    }
    normalized_fields = {
        name: expr(f"if({name} IN ({to_sql_literals(NULL_MARKERS)}), NULL, {name})")
        for name in REQUIRED_COLUMNS
    }
    parsed_fields = {
        "parsed_date": parse_local_date("order_date"),
        "parsed_revenue": parse_number("revenue"),
    }
    parsed_df = (
        explode_records(_parse_file_layouts(files), "orders", "file_id", "exported_at")
        .withColumn("record_number", expr(f"record_number + {record_offset}"))
        .withColumn("fields", csv_fields("record"))
        .withColumns(raw_fields)
        .withColumns(normalized_fields)
        .withColumns(parsed_fields)
        .selectExpr(
            *LANDING_COLUMNS,
            "order_id",
            "customer_id",
            "string(parsed_date) AS order_date",
            "parsed_revenue AS revenue",
            "utm_source",
            f"{_REJECTION_REASON} AS reason",
            *carry,
        )
    )
    return block_filter_pushdown(parsed_df)


def _parse_file_layouts(files: DataFrame) -> DataFrame:
    """Extract each file's `records`, its header `width` and the index of each required column."""
    df = files.withColumns(
        {"header": csv_header("content"), "lines": csv_records("content")}
    )
    return df.selectExpr(
        "*",
        f"size({_MISSING_COLUMNS}) = 0 AS readable",
        "size(header) AS width",
        *(
            f"int(array_position(header, '{c}')) - 1 AS {c}_place"
            for c in REQUIRED_COLUMNS
        ),
        "slice(lines, 2, array_size(lines)) AS records",
    )
