"""Base class and delta helpers for incremental jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.frames import union_all
from spendtrace.session import get_target_parallelism
from spendtrace.storage.batch_table import SIGN, AppendTable, BatchTable
from spendtrace.storage.scratch import scratch_folder


class IncrementalJob(ABC):
    """A job that applies input batches to tables under one folder, by default in scratch space.

    Batch IDs increase from 1; batch 0 is the initial state. Applying a batch is idempotent, even
    when retried after a partial failure. `spendtrace.streaming.runner` drives a job from streams,
    but a scheduler can also call `apply` directly.
    """

    # Whether `apply` consumes its input in a single action, in which case caching has no benefit.
    reads_input_once = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, type(self).__name__)

    def prepare(self, *inputs: DataFrame) -> Sequence[DataFrame]:
        """Transform raw batch or streaming inputs into the form that `apply` expects."""
        return inputs

    @abstractmethod
    def apply(self, batch_id: int, *prepared_inputs: DataFrame) -> None:
        """Apply a batch to the tables, starting from their state after the previous batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> BatchTable:
        """Return a keyed table in the job's folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, key)

    def large_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        clustered_by: Sequence[str] = (),
    ) -> BatchTable:
        """Return a keyed table that grows with the data, bucketed so lookups don't shuffle it."""
        bucket_options = {
            "buckets": get_target_parallelism(self.spark),
            "clustered_by": clustered_by,
        }
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, key, **bucket_options
        )

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in the job's folder."""
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)


def to_signed_deltas(changes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Convert inserts and retractions to deltas by negating the measures of retracted rows."""
    present_measures = [name for name in measures if name in changes.columns]
    signed_measures = {
        name: expr(f"if({SIGN} < 0, -{name}, {name})") for name in present_measures
    }
    return changes.withColumns(signed_measures).drop(SIGN)


def apply_deltas(table: BatchTable, batch_id: int, *deltas: DataFrame) -> DataFrame:
    """Return the table's totals as of the previous batch, plus this batch's deltas."""
    measures = [name for name in table.columns if name not in table.key]
    combined = union_all([table.read(batch_id - 1), *deltas])
    return combined.groupBy(table.key).agg(*null_safe_sums(*measures))
