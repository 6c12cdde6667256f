"""Match web checkouts to the warehouse loads that ingested their orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import MICROS_PER_HOUR
from spendtrace.functions.frames import union_all
from spendtrace.operators.sequences import Sequences, running_min, running_total
from spendtrace.sources.tables import LOADED_AT

CHECKOUT_KEY = ("session_id", "order_id", "started_at")

# Tie-break order for simultaneous events in the reverse scan. Makes both window bounds inclusive.
_WAIT_ENDS, _LOAD, _WAIT_STARTS = range(3)


def count_order_loads(raw_orders: DataFrame) -> DataFrame:
    """Count rows per order id and load timestamp as `loaded_rows`."""
    orders_with_id = raw_orders.filter("order_id IS NOT NULL")
    return orders_with_id.groupBy("order_id", LOADED_AT).agg(
        count("*").alias("loaded_rows")
    )


def match_checkouts(
    checkouts: DataFrame, loads: DataFrame, wait_hours: int = 72
) -> DataFrame:
    """For each distinct checkout, count its order's rows loaded within the next `wait_hours`.

    A range join would pair every checkout of an order id with every load of it. Instead, each
    order's events are scanned in reverse chronological order: a checkout's match count is the
    difference between the running row counts at the two bounds of its wait window.
    """
    boundary_events = f"""
        stack(
            2,
            -unix_micros(started_at), {_WAIT_STARTS},
            -unix_micros(started_at) - {wait_hours * MICROS_PER_HOUR}L, {_WAIT_ENDS}
        ) AS (backwards, event)
    """
    events = union_all(
        [
            checkouts.selectExpr(*CHECKOUT_KEY, boundary_events, "0L AS loaded_rows"),
            loads.selectExpr(
                "*", f"-unix_micros({LOADED_AT}) AS backwards", f"{_LOAD} AS event"
            ),
        ]
    )
    match_aggregates = exprs(
        matched_rows="max(later_rows) - min(later_rows)", next_load="min(next_load)"
    )
    return (
        Sequences.of(events, "order_id", ["backwards", "event", "session_id"])
        .with_columns(
            later_rows=running_total("loaded_rows"), next_load=running_min(LOADED_AT)
        )
        .rows()
        .filter(f"event != {_LOAD}")
        .groupBy(*CHECKOUT_KEY)
        .agg(*match_aggregates)
        .selectExpr(
            *CHECKOUT_KEY,
            "matched_rows",
            "if(matched_rows > 0, next_load, NULL) AS first_loaded_at",
            "if(matched_rows > 0, 'matched', 'missing') AS status",
        )
    )
