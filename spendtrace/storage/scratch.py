"""Materialize intermediate results so they are computed once and survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendtrace.session import is_local
from spendtrace.storage.files import resolve_hadoop_path, new_attempt_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Takes a DataFrame and a label, like `materialize`.
Materializer = Callable[[DataFrame, str], DataFrame]


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="spendtrace-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{scratch_root(spark)}/spendtrace-{app_id}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write the DataFrame to scratch space and read it back.

    This truncates the lineage, freezes non-deterministic results, and gives the optimizer accurate
    size statistics for choosing join strategies.
    """
    return _written(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `Materializer` that writes to a new scratch folder, which is deleted on exit."""
    temp_folder = scratch_folder(spark, "job")
    try:
        yield lambda rows, label: _written(
            rows, new_attempt_path(f"{temp_folder}/{label}")
        )
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, temp_folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block, leaving no files behind.

    The cache is populated eagerly, so joins inside the block are planned using its actual size.
    Lineage is preserved, so the DataFrame must be deterministic.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
