"""Tables that store the latest version of each order and each campaign-day.

Every row records the update that produced it, and deleted orders are kept as tombstones. Stale or
duplicate updates therefore have no effect.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendtrace.functions.amounts import AMOUNT_TYPE
from spendtrace.incremental.job import IncrementalJob
from spendtrace.operators.customers import (
    acquisition_restatements,
    dated_customer_orders,
    first_orders,
)
from spendtrace.operators.staging import (
    AD_MEASURES,
    CAMPAIGN_DAY_KEY,
    ORDER_COLUMNS,
    stage_ads,
    stage_orders,
)
from spendtrace.operators.versions import latest
from spendtrace.sources.google_batches import parse_google_batches
from spendtrace.sources.landed import LANDING_ORDER, get_accepted_records
from spendtrace.sources.meta_pages import parse_meta_pages
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.batch_table import SIGN, INITIAL_BATCH, BatchTable

LANDED_AD_SCHEMA = f"""
    date_day date, channel string, campaign_id string, campaign_name string, spend {AMOUNT_TYPE},
    impressions bigint, clicks bigint, platform_conversions {AMOUNT_TYPE},
    platform_conversion_value {AMOUNT_TYPE}, landed_at timestamp, landing_id bigint, record_number int
"""
_ORDER_SCHEMA = f"""
    order_id string, customer_id string, order_date date, revenue {AMOUNT_TYPE}, utm_source string,
    channel string, changed_at timestamp, change_id bigint, deleted boolean
"""
_CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def stage_landed_ads(meta_pages: DataFrame, google_batches: DataFrame) -> DataFrame:
    """Parse Meta and Google payloads into the common ad schema, including rejected records."""
    passthrough_cols = ("source", *LANDING_ORDER, "reason")
    return stage_ads(
        parse_meta_pages(meta_pages),
        parse_google_batches(google_batches),
        *passthrough_cols,
    )


class StoredOrders(IncrementalJob):
    """Maintains the current orders from the shop's change feed of upserts and deletes."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._table = self.large_table(
            "orders", f"{_ORDER_SCHEMA}, in_start boolean", ["order_id"]
        )

    def initialise(self, current_orders: DataFrame) -> None:
        """Write the initial snapshot from staged orders, one row per order id."""
        _write_initial_snapshot(
            self._table, current_orders.withColumn("deleted", lit(False))
        )

    def prepare(self, order_changes: DataFrame) -> Sequence[DataFrame]:
        flagged_df = order_changes.selectExpr("*", "change_type = 'delete' AS deleted")
        return [stage_orders(flagged_df, *_CHANGE_ORDER_COLUMNS, "deleted")]

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        _merge_newer(self._table, batch_id, changes_df, _CHANGE_ORDER_COLUMNS)

    def read(self) -> DataFrame:
        active_df = self._table.read().filter("NOT deleted")
        return active_df.selectExpr(*ORDER_COLUMNS, _origin_sql("change_id"))

    def last_batch(self) -> int:
        """Return the id of the latest batch reflected in `read`."""
        return self._table.next_batch() - 1

    def changes(self, batch_id: int) -> DataFrame:
        """Return the order versions that a batch added and retracted."""
        return (
            self._table.changes(batch_id)
            .filter("NOT deleted")
            .selectExpr(*ORDER_COLUMNS, SIGN)
        )

    def acquisition_restatements(self, batch_id: int) -> DataFrame:
        """Return the customers whose acquisition was restated by a batch.

        Only customers affected by the batch are compared, and only their first unchanged order can
        matter. First orders are selected before the join to avoid skew from shared customer ids.
        """
        changes_df = self.changes(batch_id)
        affected_customers = changes_df.select("customer_id").distinct()
        unchanged_df = dated_customer_orders(
            self._table.untouched(batch_id).filter("NOT deleted")
        )
        first_orders_df = first_orders(unchanged_df).join(
            affected_customers, "customer_id", "left_semi"
        )
        before_df, after_df = (
            first_orders_df.unionByName(
                changes_df.filter(f"{SIGN} = {sign}").select(first_orders_df.columns)
            )
            for sign in (-1, 1)
        )
        return acquisition_restatements(before_df, after_df)


class StoredCampaignDays(IncrementalJob):
    """Maintains the current campaign-days by upserting records from new ad extracts."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"{LANDED_AD_SCHEMA}, in_start boolean"
        self._table = self.large_table("campaign_days", schema, CAMPAIGN_DAY_KEY)

    def initialise(self, current_campaign_days: DataFrame) -> None:
        """Write the initial snapshot. Updates replace a row unless they predate its load time."""
        _write_initial_snapshot(
            self._table, current_campaign_days.withColumnRenamed(LOADED_AT, "landed_at")
        )

    def prepare(
        self, meta_pages: DataFrame, google_batches: DataFrame
    ) -> Sequence[DataFrame]:
        return [get_accepted_records(stage_landed_ads(meta_pages, google_batches))]

    def apply(self, batch_id: int, records_df: DataFrame) -> None:
        _merge_newer(self._table, batch_id, records_df, LANDING_ORDER)

    def read(self) -> DataFrame:
        output_cols = (
            *CAMPAIGN_DAY_KEY,
            "campaign_name",
            *AD_MEASURES,
            "landed_at AS as_of",
        )
        return self._table.read().selectExpr(*output_cols, _origin_sql("landing_id"))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the campaign-day versions that a batch added and retracted."""
        return self._table.changes(batch_id)


def _write_initial_snapshot(table: BatchTable, df: DataFrame) -> None:
    """Write the initial batch. Missing update metadata is set to null, which sorts lowest."""
    null_cols = {name: lit(None) for name in table.columns if name not in df.columns}
    table.replace(INITIAL_BATCH, df.withColumns({**null_cols, "in_start": lit(True)}))


def _merge_newer(
    table: BatchTable, batch_id: int, df: DataFrame, precedence: Sequence[str]
) -> None:
    deduplicate = partial(
        latest, key=table.key, precedence=precedence, in_start="bool_or(in_start)"
    )
    table.merge(batch_id, df.withColumn("in_start", lit(False)), deduplicate)


def _origin_sql(update_id_col: str) -> str:
    return f"if({update_id_col} IS NULL, 'kept', if(in_start, 'updated', 'inserted')) AS origin"
