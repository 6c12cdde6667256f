"""Shared helpers for the three landed payload parsers.

A parser turns payloads (API pages, result batches, export files) into one row per record, and
never fails on malformed input. Each row has the raw table's columns plus:

* `source`, `landing_id` and `landed_at`: the payload it came from;
* `record_number`: its 1-based position in the payload, or 0 if the whole payload is rejected;
* `reason`: the rejection reason, or null if the record is accepted.

The parsers are stateless and do not shuffle, so they support both batch and streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from spendtrace.functions.dates import parse_iso_date

# Among records with the same key, the one that sorts highest on these columns is the latest.
LANDING_ORDER = ("landed_at", "landing_id", "record_number")
LANDING_COLUMNS = ("source", *LANDING_ORDER)
RECORD_ID = ("source", "landing_id", "record_number")
REJECTS_SCHEMA = "source string, landing_id bigint, record_number int, reason string"


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records_df.filter("reason IS NULL").drop("reason")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the ID and reason for each rejected payload or record, without its content."""
    return records_df.filter("reason IS NOT NULL").selectExpr(*RECORD_ID, "reason")


def explode_records(
    df: DataFrame, source: str, id_col: str, timestamp_col: str
) -> DataFrame:
    """Explode each payload's `records` into rows, emitting a single row if it isn't `readable`."""
    exploded_df = df.selectExpr(
        "*", "posexplode(if(readable, records, array(NULL))) AS (position, record)"
    )
    return exploded_df.selectExpr(
        "*",
        f"'{source}' AS source",
        f"{id_col} AS landing_id",
        f"{timestamp_col} AS landed_at",
        "if(readable, position + 1, 0) AS record_number",
    )


def zero_if_absent(metric_col: str) -> str:
    """Return SQL that defaults a null metric to '0', since the platforms omit zero metrics."""
    return f"coalesce({metric_col}, '0')"


def ad_rejection_reason(date_col: str, *metric_cols: str) -> Column:
    """Return an ad record's rejection reason, or null if valid. Metrics must already be parsed."""
    any_metric_null = " OR ".join(f"{metric} IS NULL" for metric in metric_cols)
    return (
        when(expr("record_number = 0"), "bad_response")
        .when(isnull("campaign_id"), "missing_campaign")
        .when(isnull(parse_iso_date(date_col)), "bad_date")
        .when(expr(any_metric_null), "bad_number")
    )
