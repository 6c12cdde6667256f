"""Stored orders bucketed by customer, used to recompute a first order after a retraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spendtrace.functions.amounts import AMOUNT_TYPE
from spendtrace.incremental.job import IncrementalJob
from spendtrace.incremental.versioned import StoredOrders
from spendtrace.operators.skew import find_hot_keys
from spendtrace.session import shuffle_partitions
from spendtrace.storage.batch_table import SIGN, INITIAL_BATCH

_SCHEMA = f"""
    customer_id string, slice int, order_date date, order_id string, channel string,
    revenue {AMOUNT_TYPE}
"""
_BUCKET_COLUMNS = ("customer_id", "slice")


class CustomerHistories:
    """Each customer's current orders, bucketed by customer and a salt column, `slice`.

    Most customers use salt 0. Customers that are hot keys at initialisation have their orders
    spread over salts from 1 up, one per shuffle partition, so that no single task gets them all.
    """

    def __init__(self, job: IncrementalJob, orders: StoredOrders):
        self._orders = orders
        self._table = job.large_table(
            "histories", _SCHEMA, ["order_id"], clustered_by=_BUCKET_COLUMNS
        )
        self._hot = job.keyed_table(
            "hot_customers", "hot_id string, slices int", ["hot_id"]
        )

    def initialise(self) -> None:
        """Detect hot keys and bucket the currently stored orders, unless already initialised."""
        if self._table.has(INITIAL_BATCH):
            return
        orders = self._orders.read()
        hot_keys = find_hot_keys(orders, "customer_id")
        hot_customers = orders.filter(
            hot_keys.match if hot_keys else "false"
        ).selectExpr(
            "customer_id AS hot_id",
            f"{shuffle_partitions(orders.sparkSession)} AS slices",
        )
        self._hot.replace(INITIAL_BATCH, hot_customers.distinct())
        self._table.replace(self._orders.last_batch(), self._placed(orders))

    def follow(self, batch_id: int) -> None:
        """Apply a batch's changes from the stored orders to the histories table."""
        self.initialise()
        changes = self._placed(self._orders.changes(batch_id))
        self._table.upsert(
            batch_id, changes.filter(f"{SIGN} > 0"), changes.filter(f"{SIGN} < 0")
        )

    def read(self) -> DataFrame:
        """Read all current orders, including the `CLUSTER` bucketing column."""
        return self._table.clustered()

    def of_customers(self, customers: DataFrame, as_of: int) -> DataFrame:
        """Look up the given customers' orders as of the end of batch `as_of`."""
        all_salts_sql = "explode(coalesce(sequence(1, slices), array(0)))"
        return self._table.lookup(
            self._sliced(customers.select("customer_id"), all_salts_sql), as_of
        )

    def _placed(self, orders: DataFrame) -> DataFrame:
        return self._sliced(orders, "coalesce(1 + pmod(hash(order_id), slices), 0)")

    def _sliced(self, df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(
            broadcast(self._hot.read()), expr("customer_id <=> hot_id"), "left"
        )
        return with_salt_counts.selectExpr(*df.columns, f"{salt_sql} AS slice")
