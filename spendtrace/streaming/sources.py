"""Streaming file sources for the input tables."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spendtrace.sources.tables import SCHEMAS, read_table, table_path
from spendtrace.storage.files import (
    list_committed_folders,
    committing_writer,
    is_file,
    new_attempt_path,
    status,
)

REPLAY_BATCHES = 3
# Micro-batches are cached on the executors during processing, so split a large backlog by size.
BATCH_BYTES_SETTING = "spark.spendtrace.maxBatchBytes"
DEFAULT_BATCH_BYTES = 32 * 2**30


class ChangedSourceError(RuntimeError):
    """Raised when an already ingested source file has been modified or deleted."""


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using an input table's schema.

    Each micro-batch reads whole files up to the smaller of `batch_bytes` and the session's limit,
    but always at least one file.
    """
    limit = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option(
        "maxBytesPerTrigger", min(batch_bytes or limit, limit)
    ).parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_folder: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay all rows of a stored table as a stream of several micro-batches.

    Files are streamed in place, so later runs pick up newly added files. If a new job starts with
    fewer files than batches, one file is first split into smaller files under `work_folder`. If
    that source file changes, later runs raise `ChangedSourceError`, because its new rows cannot be
    identified.
    """
    path = table_path(data_dir, table)
    splits_dir = f"{work_folder}/replay/{table}"

    def read_in_batches(folder: str) -> DataFrame:
        return read_folder_stream(
            spark, folder, table, status(spark, folder).size // batches + 1
        )

    has_checkpoint = status(spark, f"{work_folder}/checkpoint") is not None
    if not has_checkpoint and not list_committed_folders(spark, f"{splits_dir}/*/*"):
        input_files = read_table(spark, data_dir, table).inputFiles()
        if 0 < len(input_files) < batches:
            source_file = unquote(min(input_files))
            df = spark.read.schema(SCHEMAS[table]).parquet(source_file)
            rows_per_file = math.ceil(df.count() / batches)
            writer = committing_writer(df).option("maxRecordsPerFile", rows_per_file)
            writer.save(
                f"{new_attempt_path(splits_dir)}/{_get_file_signature(spark, source_file)}"
            )
    committed_splits = list_committed_folders(spark, f"{splits_dir}/*/*")
    if not committed_splits:
        return read_in_batches(path)

    signature = committed_splits[0].rpartition("/")[2]
    source_name = signature.split("-", 2)[2]
    source_file = path if is_file(spark, path) else f"{path}/{source_name}"
    if _get_file_signature(spark, source_file) != signature:
        raise ChangedSourceError(
            f"{source_file} changed after {work_folder} took it in; start a new job"
        )
    if source_file == path:
        return read_in_batches(committed_splits[0])
    # Spark reports the file name in URI-encoded form.
    decoded_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    unsplit_stream = read_in_batches(path).filter(decoded_name != source_name)
    return read_in_batches(committed_splits[0]).unionByName(unsplit_stream)


def _get_file_signature(spark: SparkSession, path: str) -> str | None:
    file_status = status(spark, path)
    return (
        file_status
        and f"{file_status.size}-{file_status.modified}-{path.rpartition('/')[2]}"
    )
