"""Deduplicate repeated, corrected and restated rows to their current version.

The latest row is selected with `max` over a struct instead of a window. This allows map-side
aggregation, so even a key with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendtrace.functions.columns import exprs
from spendtrace.functions.membership import null_safe_semi_join
from spendtrace.operators.skew import repeat_rows
from spendtrace.operators.staging import CAMPAIGN_DAY_KEY
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.scratch import Materializer, materialize

# The latest load takes precedence. The other columns are deterministic tiebreakers within a load.
ORDER_PRECEDENCE = (LOADED_AT, "revenue", "order_date", "customer_id", "utm_source")
AD_PRECEDENCE = (
    LOADED_AT,
    "spend",
    "platform_conversions",
    "platform_conversion_value",
    "impressions",
    "clicks",
    "campaign_name",
)


def latest(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the highest-ranked row per key by `precedence`, with nulls ranked lowest.

    SQL `aggregates` are computed over all rows of a key, and add or replace columns by name.
    """
    grouped_columns = [*key, *aggregates]
    sort_columns = dict.fromkeys(
        [*precedence, *(c for c in rows.columns if c not in grouped_columns)]
    )
    latest_rows = rows.groupBy(*key).agg(
        *exprs(_winner=f"max(struct({', '.join(sort_columns)}))", **aggregates)
    )
    columns = dict.fromkeys([*rows.columns, *aggregates])
    return latest_rows.selectExpr(
        *(c if c in grouped_columns else f"_winner.{c}" for c in columns)
    )


def get_precedence_prefix(precedence: Sequence[str], column: str) -> Sequence[str]:
    """Return `precedence` up to and including `column`, enough to determine its current value."""
    return precedence[: precedence.index(column) + 1]


def current_orders(stamped_orders: DataFrame) -> DataFrame:
    """Deduplicate staged orders with load timestamps by order ID, adding a `versions` count."""
    valid_orders = stamped_orders.filter("order_id IS NOT NULL")
    return latest(valid_orders, ["order_id"], ORDER_PRECEDENCE, versions="count(*)")


def current_revenue(stamped_orders: DataFrame) -> DataFrame:
    """Return the `order_id` and `revenue` of `current_orders` without shuffling unused columns."""
    precedence = get_precedence_prefix(ORDER_PRECEDENCE, "revenue")
    valid_orders = stamped_orders.filter("order_id IS NOT NULL").select(
        "order_id", *precedence
    )
    return latest(valid_orders, ["order_id"], precedence).drop(LOADED_AT)


def current_campaign_days(stamped_ads: DataFrame) -> DataFrame:
    """Deduplicate staged ads with load timestamps by campaign-day, adding a `versions` count."""
    valid_ads = stamped_ads.filter("date_day IS NOT NULL AND campaign_id IS NOT NULL")
    return latest(valid_ads, CAMPAIGN_DAY_KEY, AD_PRECEDENCE, versions="count(*)")


def get_superseded_rows(
    rows: DataFrame,
    current: DataFrame,
    key: Sequence[str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the rows superseded by their key's `current` version, including its exact duplicates.

    Few keys have multiple `versions`. Their current rows are materialized first, since the actual
    size determines whether the semi join can avoid shuffling `rows`.
    """
    latest_rows = materializer(
        current.filter("versions > 1").select(rows.columns), "contested"
    )
    all_versions = null_safe_semi_join(rows, latest_rows.select(*key))
    weighted = all_versions.selectExpr("*", "1 AS copies").unionByName(
        latest_rows.selectExpr("*", "-1 AS copies")
    )
    return repeat_rows(
        weighted.groupBy(rows.columns).agg(*exprs(copies="sum(copies)")), "copies"
    )
