"""Run incremental jobs as Structured Streaming queries."""

from collections.abc import Mapping
from contextlib import nullcontext
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from spendtrace.functions.frames import union_all
from spendtrace.incremental.job import IncrementalJob
from spendtrace.session import SHUFFLE_PARTITIONS, get_target_parallelism, configured
from spendtrace.storage.batch_table import INITIAL_BATCH
from spendtrace.storage.scratch import cached

AVAILABLE_NOW = MappingProxyType({"availableNow": True})

# State grows with the number of keys, so use RocksDB to keep it on disk instead of the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    job: IncrementalJob, *streams: DataFrame, trigger: Mapping = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a single query that passes each micro-batch of all input streams to the job.

    The checkpoint is stored in the job's folder and must be kept or deleted along with its data.
    On restart, Spark replays the unfinished batch with the same batch ID, and the job completes it.
    """
    prepared_streams = job.prepare(*streams)
    input_names = [f"input_{index}" for index in range(len(prepared_streams))]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with nullcontext() if job.reads_input_once else cached(batch_df):
            inputs = [
                batch_df.filter(isnotnull(name)).select(f"{name}.*")
                for name in input_names
            ]
            job.apply(INITIAL_BATCH + 1 + batch_id, *inputs)

    combined_stream = union_all(
        stream.select(struct("*").alias(name))
        for stream, name in zip(prepared_streams, input_names, strict=True)
    )
    with configured(job.spark, _query_settings(job.spark)):
        return (
            combined_stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{job.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def run_available_now(job: IncrementalJob, *streams: DataFrame) -> DataFrame:
    """Process all new data currently available in the streams and return the job's result."""
    start(job, *streams).awaitTermination()
    return job.read()


def _query_settings(spark: SparkSession) -> Mapping[str, str]:
    """Return the Spark settings to apply during query startup. The query keeps its own copy."""
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_SETTINGS.items()
    }
    # Each shuffle partition has its own state store, and Spark never coalesces these partitions.
    return {**settings, SHUFFLE_PARTITIONS: str(get_target_parallelism(spark))}
