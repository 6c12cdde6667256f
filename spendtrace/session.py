"""SparkSession defaults and session-level helpers."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Name = TypeVar("Name")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A build or micro-batch generates more classes than fit in the default codegen cache (100).
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, which affect only performance."""
    builder = SparkSession.builder.appName("spendtrace")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count for work Spark won't coalesce, at most one per core locally."""
    if is_local(spark):
        return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return shuffle_partitions(spark)


def distribute_package(spark: SparkSession) -> None:
    """Add the checkout to the workers' PYTHONPATH so the library need not be installed."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted parameters) via Arrow, avoiding Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
