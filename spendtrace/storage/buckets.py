"""Parquet folders that Spark reads as bucketed tables, so joins don't shuffle the stored rows.

Spark gets bucketing metadata from the catalog, so each folder is registered as an external table.
The entry can be derived entirely from the folder and is recreated in any session that lacks it.
"""

import hashlib
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct

from spendtrace.functions.columns import to_sql_literals
from spendtrace.session import shuffle_partitions
from spendtrace.storage.files import committing_writer, glob_paths, qualify_path, status

NAMESPACE = "spendtrace_state"
# The bucketing columns, packed into one struct. Struct equality treats null fields as equal,
# whereas a null-safe join on the individual columns cannot use bucketing.
CLUSTER = "_cluster"

_BUCKETS, _BUCKET = "bucket_count", "key_bucket"
# Up to this size, many small files would cost more than a second shuffle.
_SMALL_SOURCE_BYTES = 16 * 2**20


def write_buckets(
    df: DataFrame, folder: str, columns: Sequence[str], num_buckets: int
) -> None:
    """Write a new folder with one partition and file per bucket, plus its commit marker.

    Large sources get at least one bucket per shuffle partition. This avoids reshuffling data that
    was just grouped by the same columns, and keeps each bucket small enough for one task.
    """
    spark = df.sparkSession
    if _has_large_source(df):
        num_buckets = max(num_buckets, shuffle_partitions(spark))
    partition_cols = {
        _BUCKETS: lit(num_buckets),
        _BUCKET: pmod(F.hash(CLUSTER), num_buckets),
    }
    partitioned_df = df.repartition(num_buckets, *columns).withColumn(
        CLUSTER, struct(*columns)
    )
    (
        committing_writer(partitioned_df.withColumns(partition_cols))
        .partitionBy(*partition_cols)
        .bucketBy(num_buckets, CLUSTER)
        .options(path=qualify_path(spark, folder), partitionOverwriteMode="static")
        .saveAsTable(_table_name(spark, folder))
    )


class Buckets:
    """A bucketed table whose `rows` can be joined or grouped by `CLUSTER` without a shuffle."""

    def __init__(self, df: DataFrame, num_buckets: int):
        self.rows = df
        self.count = num_buckets

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, schema: str, cluster_type: str
    ) -> "Buckets | None":
        """Open a folder using its stored bucket count; None if not written by `write_buckets`."""
        partition_dirs = glob_paths(spark, f"{folder}/{_BUCKETS}=*")
        if not partition_dirs:
            return None
        table = _table_name(spark, folder)
        num_buckets = int(partition_dirs[0].rpartition("=")[2])
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table}
                ({schema}, {CLUSTER} {cluster_type}, {_BUCKETS} int, {_BUCKET} int)
            USING parquet PARTITIONED BY ({_BUCKETS}, {_BUCKET})
            CLUSTERED BY ({CLUSTER}) INTO {num_buckets} BUCKETS LOCATION {to_sql_literals([folder])}
        """)
        # Even an existing table can be missing partitions if the run that created it was aborted.
        spark.catalog.recoverPartitions(table)
        return cls(spark.table(table), num_buckets)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose cluster key is in `keys_df`, reading only the matching buckets."""
        bucket_expr = pmod(F.hash(CLUSTER), self.count)
        bucket_ids = self._clusters(keys_df).agg(collect_set(bucket_expr)).first()[0]
        pruned_df = self.rows.filter(col(_BUCKET).isin(bucket_ids))
        return self._join(pruned_df, keys_df.distinct(), "left_semi")

    def not_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose cluster key is not in `keys_df`, which must have no hot keys."""
        return self._join(self.rows, keys_df, "left_anti")

    def _clusters(self, keys_df: DataFrame) -> DataFrame:
        fields = self.rows.schema[CLUSTER].dataType
        key_cols = (
            col(field.name).cast(field.dataType).alias(field.name) for field in fields
        )
        return keys_df.select(struct(*key_cols).alias(CLUSTER))

    def _join(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        # Each task builds a hash table of one bucket's keys, so the stored rows need no sort.
        joined_df = df.join(self._clusters(keys_df).hint("shuffle_hash"), CLUSTER, how)
        return joined_df.drop(CLUSTER, _BUCKETS, _BUCKET)


def _has_large_source(df: DataFrame) -> bool:
    files = (status(df.sparkSession, unquote(file)) for file in df.inputFiles())
    cumulative_sizes = accumulate(file.size for file in files if file)
    return any(size > _SMALL_SOURCE_BYTES for size in cumulative_sizes)


def _table_name(spark: SparkSession, folder: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {NAMESPACE}")
    digest = hashlib.sha256(qualify_path(spark, folder).encode()).hexdigest()
    return f"{NAMESPACE}.snapshot_{digest[:32]}"
