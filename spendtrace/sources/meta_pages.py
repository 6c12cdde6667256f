"""Parse landed Meta Insights API pages into campaign-day records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, from_json, lit, transform, xxhash64

from spendtrace.functions.actions import action_value
from spendtrace.functions.amounts import parse_integer, parse_number
from spendtrace.functions.columns import to_sql_literals
from spendtrace.functions.frames import block_filter_pushdown
from spendtrace.sources.landed import (
    LANDING_COLUMNS,
    ad_rejection_reason,
    explode_records,
    zero_if_absent,
)

# Leaf fields are strings because numbers may be quoted or unquoted, and so that a malformed value
# invalidates only its own record. `paging` is omitted because its URLs contain the access token.
_ENVELOPE_SCHEMA = """
    items array<struct<seal: string, data: array<struct<
        date_start: string, campaign_id: string, campaign_name: string, spend: string,
        impressions: string, clicks: string, actions: string, action_values: string>>>>,
    malformed string
"""
_PAGE = "get(envelope.items, 1)"
_IS_READABLE = f"""
    http_status = 200 AND envelope.malformed IS NULL AND size(envelope.items) = 3
    AND get(envelope.items, 0).seal = seal AND get(envelope.items, 2).seal = seal
    AND {_PAGE} IS NOT NULL AND forall({_PAGE}.data, record -> record IS NOT NULL) IS NOT FALSE
"""
_ACTION_SCHEMA = "struct<action_type: string, value: string>"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "malformed", "allowSingleQuotes": "false"}
_ACTION_COLUMNS = ("actions", "action_values")


def parse_meta_pages(
    pages: DataFrame, purchase_action: str = "purchase", keep_actions: bool = False
) -> DataFrame:
    """Parse each element of a page's `data` into a record; see `spendtrace.sources.landed`.

    `purchase_action` is the action type that counts as a purchase. With `keep_actions`, the
    output also includes the full `actions` and `action_values` arrays.
    """
    purchase_literal = to_sql_literals([purchase_action])
    metrics = {
        "spend": parse_number(zero_if_absent("spend")),
        "impressions": parse_integer(zero_if_absent("impressions")),
        "clicks": parse_integer(zero_if_absent("clicks")),
        "purchases": action_value("actions", purchase_literal),
        "purchase_value": action_value("action_values", purchase_literal),
    }
    parsed_df = (
        explode_records(_decode_pages(pages), "meta", "page_id", "fetched_at")
        .selectExpr(*LANDING_COLUMNS, "record.*")
        .withColumns({name: _parse_action_list(name) for name in _ACTION_COLUMNS})
        .withColumns(metrics)
        .withColumn("reason", ad_rejection_reason("date_start", *metrics))
    )
    return block_filter_pushdown(
        parsed_df if keep_actions else parsed_df.drop(*_ACTION_COLUMNS)
    )


def _decode_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's JSON body into `records` and a `readable` flag.

    The JSON parser stops after the first value and ignores trailing content. To detect that, the
    body is wrapped in an array between two sentinels. These contain the body's hash, which the
    body cannot forge, so they appear at the expected indexes only if it is exactly one JSON value.
    """
    sentinel = concat(lit('{"seal":"'), "seal", lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    return (
        pages.withColumn("seal", xxhash64("body").cast("string"))
        .withColumn("envelope", from_json(wrapped, _ENVELOPE_SCHEMA, _JSON_OPTIONS))
        .selectExpr(
            "page_id", "fetched_at", f"{_IS_READABLE} readable", f"{_PAGE}.data records"
        )
    )


def _parse_action_list(json_col: str) -> Column:
    """Parse a JSON array of actions, falling back to per-entry parsing if an entry is malformed."""
    entries = from_json(json_col, "array<string>")
    parsed_entries = transform(entries, lambda entry: from_json(entry, _ACTION_SCHEMA))
    return coalesce(from_json(json_col, f"array<{_ACTION_SCHEMA}>"), parsed_entries)
