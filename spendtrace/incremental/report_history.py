"""Snapshots of the monthly report after each daily load, for auditing late-arriving data."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from spendtrace.functions import metrics
from spendtrace.functions.amounts import AMOUNT_TOTAL_TYPE, null_safe_sums
from spendtrace.functions.dates import count_late_rows, month_start, utc_date
from spendtrace.functions.frames import union_all
from spendtrace.operators.versions import latest
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.batch_table import BatchTable

_SCHEMA = f"""
    run_day date, month date, spend {AMOUNT_TOTAL_TYPE}, revenue {AMOUNT_TOTAL_TYPE}, mer double,
    new_rows bigint, late_rows bigint
"""


def get_history_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the history table in `folder`, with one row per run day and affected month."""
    return BatchTable(spark, folder, _SCHEMA, ["run_day", "month"])


def update_history(
    history: BatchTable, ads: DataFrame, orders: DataFrame, run_day: date | None = None
) -> None:
    """Update the history through `run_day` (UTC), catching up on any missed days.

    `run_day` defaults to the latest load. `ads` and `orders` are staged rows with a load timestamp.
    Only loads on or after the last stored run day are read; that day is reprocessed because more
    data may have arrived since.
    """
    loads = union_all(
        [
            ads.selectExpr("date_day AS day", "spend", LOADED_AT),
            orders.selectExpr("order_date AS day", "revenue", LOADED_AT),
        ]
    ).filter(isnotnull("day"))
    stored_snapshots = history.read()
    last_run_day = stored_snapshots.agg(F.max("run_day")).first()[0]
    if last_run_day:
        loads = loads.filter(
            col(LOADED_AT) >= datetime.combine(last_run_day, time.min, UTC)
        )
    if run_day:
        loads = loads.filter(col(LOADED_AT) <= datetime.combine(run_day, time.max, UTC))

    deltas = (
        loads.withColumn("run_day", utc_date(LOADED_AT))
        .groupBy("run_day", month_start("day").alias("month"))
        .agg(
            *null_safe_sums("spend", "revenue", new_rows="1"),
            count_late_rows("day", "run_day"),
        )
    )
    prior_snapshots = stored_snapshots.filter(col("run_day") < lit(last_run_day))
    opening_totals = latest(
        prior_snapshots.select("run_day", "month", "spend", "revenue"),
        ["month"],
        ["run_day"],
    )
    cumulative_window = Window.partitionBy("month").orderBy("run_day")
    running_totals = union_all([opening_totals, deltas]).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("spend", "revenue")}
    )
    new_snapshots = running_totals.filter(isnotnull("new_rows")).select(
        "*", metrics.mer()
    )
    history.upsert(history.next_batch(), new_snapshots)
