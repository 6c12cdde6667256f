"""Live tables in which a later row can retract an earlier row's contribution.

Streaming aggregations do not support retractions. These jobs store the current contribution of
each order, customer or checkout in a keyed table, and update totals from the rows that each batch
retracts from or inserts into that table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendtrace.functions.amounts import AMOUNT_TOTAL_TYPE
from spendtrace.functions.channels import UNMAPPED_CHANNEL
from spendtrace.functions.columns import exprs
from spendtrace.functions.dates import count_late_rows, utc_date
from spendtrace.functions.membership import null_safe_semi_join
from spendtrace.incremental.job import IncrementalJob, apply_deltas, to_signed_deltas
from spendtrace.incremental.marts import FIRST_ORDER_SCHEMA, ChannelTables
from spendtrace.incremental.versioned import StoredOrders
from spendtrace.operators.channel_marts import (
    CHANNEL_DAY_KEY,
    order_contributions,
    order_totals,
)
from spendtrace.operators.checkouts import (
    CHECKOUT_KEY,
    match_checkouts,
    count_order_loads,
)
from spendtrace.operators.customers import first_orders
from spendtrace.operators.staging import AD_MEASURES, stage_ads, stage_orders
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.batch_table import SIGN, INITIAL_BATCH
from spendtrace.storage.scratch import temporary_tables


class LiveChannelMarts(IncrementalJob):
    """Update the channel and blended marts as raw ad and order rows arrive.

    An order that predates the customer's current first order moves the acquisition to its own date.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._firsts = self.large_table(
            "first_orders", FIRST_ORDER_SCHEMA, ["customer_id"]
        )
        self.marts = ChannelTables(self)

    def prepare(
        self, raw_meta: DataFrame, raw_google: DataFrame, raw_orders: DataFrame
    ) -> Sequence[DataFrame]:
        ads = stage_ads(raw_meta, raw_google).select(*CHANNEL_DAY_KEY, *AD_MEASURES)
        return [ads, stage_orders(raw_orders).drop("utm_source")]

    def apply(self, batch: int, ads: DataFrame, orders: DataFrame) -> None:
        self._firsts.merge(batch, orders, first_orders)
        self.marts.add(batch, ads, orders, self._firsts.changes(batch))

    def read(self) -> DataFrame:
        return self.marts.channel_daily()


class LiveOrderTotals(IncrementalJob):
    """Maintain daily orders and revenue per channel from the shop's CDC upserts and deletes."""

    _SCHEMA = (
        f"date_day date, channel string, orders bigint, revenue {AMOUNT_TOTAL_TYPE}"
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._orders = StoredOrders(spark, self.folder)
        self._totals = self.keyed_table("totals", self._SCHEMA, CHANNEL_DAY_KEY)

    def initialise(self, current_orders: DataFrame) -> None:
        """Store the initial order snapshot, one row per order ID, and its totals."""
        self._orders.initialise(current_orders)
        self._totals.replace(INITIAL_BATCH, order_totals(self._orders.read()))

    def prepare(self, order_changes: DataFrame) -> Sequence[DataFrame]:
        return self._orders.prepare(order_changes)

    def apply(self, batch: int, changes: DataFrame) -> None:
        self._orders.apply(batch, changes)
        contributions = order_contributions(self._orders.changes(batch), SIGN)
        totals = apply_deltas(
            self._totals, batch, to_signed_deltas(contributions, ["orders", "revenue"])
        )
        self._totals.replace(batch, totals.filter("orders > 0"))

    def read(self) -> DataFrame:
        daily_totals = self._totals.read().filter("date_day IS NOT NULL")
        return daily_totals.withColumnRenamed("date_day", "order_date")


class OrderQualityMonitor(IncrementalJob):
    """Count incomplete, unmapped, late and duplicate raw orders per UTC load day.

    Every row with an order ID counts as a duplicate, except one per ID on its earliest load day.
    """

    _SCHEMA = """
        load_day date, loaded_rows bigint, missing_order_id bigint, missing_customer_id bigint,
        missing_date bigint, missing_revenue bigint, unmapped_source bigint, late_rows bigint,
        duplicate_rows bigint
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._first_loads = self.large_table(
            "first_loads", "order_id string, load_day date", ["order_id"]
        )
        self._monitor = self.keyed_table("monitor", self._SCHEMA, ["load_day"])

    def prepare(self, raw_orders: DataFrame) -> Sequence[DataFrame]:
        return [
            stage_orders(
                raw_orders.withColumn("load_day", utc_date(LOADED_AT)), "load_day"
            )
        ]

    def apply(self, batch: int, orders: DataFrame) -> None:
        def get_first_loads(loads: DataFrame, **aggregates: str) -> DataFrame:
            return loads.groupBy("order_id").agg(
                *exprs(load_day="min(load_day)", **aggregates)
            )

        self._first_loads.merge(
            batch, orders.filter("order_id IS NOT NULL"), get_first_loads
        )
        quality_metrics = exprs(
            loaded_rows="count(*)",
            missing_order_id="count_if(order_id IS NULL)",
            missing_customer_id="count_if(customer_id IS NULL)",
            missing_date="count_if(order_date IS NULL)",
            missing_revenue="count_if(revenue IS NULL)",
            unmapped_source=f"count_if(channel = '{UNMAPPED_CHANNEL}')",
            duplicate_rows="count(order_id)",
        )
        counts = orders.groupBy("load_day").agg(
            *quality_metrics, count_late_rows("order_date", "load_day")
        )
        first_load_changes = self._first_loads.changes(batch)
        duplicate_deltas = first_load_changes.selectExpr(
            "load_day", f"-{SIGN} AS duplicate_rows"
        )
        self._monitor.replace(
            batch, apply_deltas(self._monitor, batch, counts, duplicate_deltas)
        )

    def read(self) -> DataFrame:
        return self._monitor.read()


class CheckoutMatch(IncrementalJob):
    """Track whether each web checkout's order was loaded into the warehouse on time.

    A checkout is marked missing until a matching load record arrives, however late it is delivered.
    """

    _LOADS = f"order_id string, {LOADED_AT} timestamp, loaded_rows bigint"
    _OUTCOMES = """
        session_id bigint, order_id string, started_at timestamp, matched_rows bigint,
        first_loaded_at timestamp, status string
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._loads = self.append_table("loads", self._LOADS)
        self._outcomes = self.large_table("outcomes", self._OUTCOMES, ["session_id"])

    def prepare(
        self, raw_sessions: DataFrame, raw_orders: DataFrame
    ) -> Sequence[DataFrame]:
        checkouts = raw_sessions.filter("order_id IS NOT NULL").select(*CHECKOUT_KEY)
        return [checkouts, raw_orders.select("order_id", LOADED_AT)]

    def apply(self, batch: int, checkouts: DataFrame, orders: DataFrame) -> None:
        self._loads.append(batch, count_order_loads(orders))
        affected_outcomes = self._outcomes.lookup(orders.select("order_id"), batch - 1)
        with temporary_tables(self.spark) as materialize:
            to_match = materialize(
                affected_outcomes.select(*CHECKOUT_KEY)
                .unionByName(checkouts)
                .distinct(),
                "due",
            )
            loads = materialize(
                null_safe_semi_join(self._loads.read(), to_match.select("order_id")),
                "loads",
            )
            self._outcomes.upsert(batch, match_checkouts(to_match, loads))

    def read(self) -> DataFrame:
        return self._outcomes.read()
