"""Count tokens per document in flat, unindexed token files.

Each file is a raw array of token ids in which a separator terminates each document. Files are split
into blocks, and each block is scanned for separators independently. A document may span any number
of blocks, so a prefix scan over the block summaries gives each block the number of preceding
documents and the start offset of the current one. Token ids are read once and never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from spendtrace.llm.batches import Batches, map_batches
from spendtrace.session import shuffle_partitions
from spendtrace.storage.files import resolve_arrow_path
from spendtrace.storage.scratch import materialize

BLOCK_TOKENS = 1 << 21
BLOCKS_PER_STRETCH = 4096


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the files at a path or glob, returning `path` and `size` in bytes."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files.selectExpr("path", "length AS size")


def count_tokens(
    files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: `path`, 0-based `ordinal`, `start`, `n_tokens`, `terminated`.

    `files` must have `size` and `path`, an absolute path or URI that all executors can open.
    `id_type` is a NumPy dtype. `start` is the document's token offset in the file. `n_tokens`
    excludes the separator, so consecutive separators yield a document of 0 tokens. Tokens after
    the last separator form a document with `terminated` set to false.

    Files are deduplicated by path. Empty files and rows with a null path or size are skipped.
    A file that ends partway through a token id, or before its listed size, raises an error.
    """

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_pylist():
                yield _find_document_ends(
                    block, separator, np.dtype(id_type), block_tokens
                )

    last_block = expr(f"(size - 1) DIV {block_tokens * np.dtype(id_type).itemsize}")
    blocks = (
        files.filter("path IS NOT NULL AND size > 0")
        .groupBy("path")
        .agg(F.max("size").alias("size"))
        .withColumn("block", explode(sequence(lit(0), last_block)))
        .repartition(shuffle_partitions(files.sparkSession), "path", "block")
    )
    document_ends = map_batches(
        blocks, scan_blocks, "path string, block long, ends array<long>, tokens long"
    )
    document_ends = materialize(document_ends.filter("size(ends) > 0"), "separators")

    def build_document(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), "end_before", lit(-1)) + 1
        return struct(
            (col("documents_before") + index).alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("tokens")).alias("terminated"),
        )

    ends_with_offsets = document_ends.join(_carries(document_ends), ["path", "block"])
    return ends_with_offsets.select("path", inline(transform("ends", build_document)))


def _find_document_ends(
    block: dict, separator: int, id_type: np.dtype, block_tokens: int
) -> pa.RecordBatch:
    """Find document end offsets in a block: each separator, plus EOF if the file is unterminated."""
    total_tokens, trailing_bytes = divmod(block["size"], id_type.itemsize)
    block_start = block["block"] * block_tokens
    expected_bytes = min(block_tokens, total_tokens - block_start) * id_type.itemsize
    file_system, path = resolve_arrow_path(block["path"])
    with file_system.open_input_file(path) as source:
        content = source.read_at(expected_bytes, block_start * id_type.itemsize)
    if trailing_bytes or len(content) < expected_bytes:
        raise ValueError(f"The token file {block['path']} is cut off")
    ids = np.frombuffer(content, id_type)
    ends = block_start + np.flatnonzero(ids == separator)
    if block_start + len(ids) == total_tokens and ids[-1] != separator:
        ends = np.append(ends, total_tokens)
    return pa.record_batch(
        {
            "path": [block["path"]],
            "block": [block["block"]],
            "ends": [ends],
            "tokens": [total_tokens],
        }
    )


def _carries(document_ends: DataFrame) -> DataFrame:
    """Compute each block's `documents_before` count and previous document end, `end_before`.

    The per-file prefix scan has two levels, within groups of blocks (`stretch`) and then across
    groups, so even a single very large file is distributed over multiple tasks.
    """
    summaries = document_ends.selectExpr(
        "path",
        "block",
        f"block DIV {BLOCKS_PER_STRETCH} AS stretch",
        "size(ends) AS documents",
        "array_max(ends) AS last_end",
    )

    def aggregate_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_documents = coalesce(F.sum("documents").over(window), lit(0))
        return struct(
            n_documents.alias("documents"), F.max("last_end").over(window).alias("end")
        )

    group_offsets = (
        summaries.groupBy("path", "stretch")
        .agg(F.sum("documents").alias("documents"), F.max("last_end").alias("last_end"))
        .select("path", "stretch", aggregate_preceding("stretch", "path").alias("far"))
    )
    local_offsets = summaries.withColumn(
        "near", aggregate_preceding("block", "path", "stretch")
    )
    return local_offsets.join(group_offsets, ["path", "stretch"]).selectExpr(
        "path",
        "block",
        "far.documents + near.documents AS documents_before",
        "greatest(far.end, near.end) AS end_before",
    )
