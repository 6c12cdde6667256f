"""Exact deduplication that handles heavily duplicated texts separately to avoid skew.

Texts are duplicates if they match after lowercasing A-Z, and the row with the largest id is kept.
Misra-Gries summaries identify candidate hot digests, which an exact count then verifies. The row to
keep for each hot digest is broadcast, so its duplicates are resolved without a shuffle. Every other
digest covers at most a small fraction of the rows and goes through a regular shuffle.

Null and empty texts are equal. Null ids rank last. If rows tie, exactly one is kept.
"""

import hashlib
from collections import Counter
from collections.abc import Hashable, Iterable
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
)

from spendtrace.llm.batches import Batches, map_batches, map_column, to_python_list
from spendtrace.llm.columns import first_per_key, unique_column_name
from spendtrace.session import shuffle_partitions
from spendtrace.storage.scratch import materialize

MIN_COUNTERS = 1024


def find_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary text `digest` for each row.

    `num_counters` is the Misra-Gries summary size and only affects performance. With the default,
    no shuffled digest can exceed a quarter of the average rows per task.
    """
    digests = _compute_digests(docs)
    frequent_df = broadcast(find_frequent_digests(digests, num_counters))
    digest_window = Window.partitionBy("digest")
    infrequent_df = digests.join(frequent_df, "digest", "left_anti").withColumns(
        {
            "group_size": count("*").over(digest_window),
            "winner": F.max("claim").over(digest_window),
        }
    )
    resolved_df = digests.join(frequent_df, "digest").unionByName(infrequent_df)
    return resolved_df.selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim = winner AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Duplicates of frequent texts are never shuffled."""
    digest_col, frequent_col, keep_id_col = (
        unique_column_name(docs, n) for n in ("digest", "frequent", "keep_id")
    )
    frequent_df = find_frequent_digests(_compute_digests(docs), num_counters).select(
        "digest", "winner.doc_id"
    )
    is_duplicate = (col(digest_col) == col(frequent_col)) & ~col("doc_id").eqNullSafe(
        col(keep_id_col)
    )
    candidates_df = docs.withColumn(digest_col, text_digest("text")).join(
        broadcast(frequent_df.toDF(frequent_col, keep_id_col)),
        is_duplicate,
        "left_anti",
    )
    return first_per_key(candidates_df, digest_col, desc("doc_id"), asc("text")).drop(
        digest_col
    )


def text_digest(text: Column | str) -> Column:
    """Compute the SHA-256 digest of the text's bytes after lowercasing A-Z."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.as_py().lower()).digest() for text in texts]
        )

    return map_column(coalesce(text, lit("")).cast("binary"), hash_texts, "binary")


def find_frequent_digests(
    digests: DataFrame, num_counters: int | None = None
) -> DataFrame:
    """Return `digest`, `group_size` and `winner` for digests in over 1 / (num_counters + 1) of rows.

    `winner` is the maximum `claim`. Each Misra-Gries decrement applies to num_counters + 1 counts,
    so a frequent digest also exceeds that fraction of the total count remaining in the summaries.
    At most `num_counters` digests can do so, which bounds the size of both broadcasts.
    """
    num_counters = num_counters or max(
        MIN_COUNTERS, 4 * shuffle_partitions(digests.sparkSession)
    )

    def summarize_partition(batches: Batches) -> Batches:
        summary = misra_gries(
            (to_python_list(batch["digest"]) for batch in batches), num_counters
        )
        columns = [
            pa.array(summary.keys(), pa.binary()),
            pa.array(summary.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, ["digest", "at_least"])

    summaries = map_batches(
        digests.select("digest"), summarize_partition, "digest binary, at_least long"
    )
    merged_df = materialize(
        summaries.groupBy("digest").agg(F.sum("at_least").alias("n")), "summary"
    )
    summary_total = merged_df.agg(F.sum("n")).first()[0] or 0
    candidates_df = merged_df.filter(col("n") > summary_total // (num_counters + 1))
    exact_counts = (
        digests.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.max("claim").alias("winner"))
    )
    frequent_df = exact_counts.filter(
        col("group_size") > digests.count() // (num_counters + 1)
    )
    return materialize(frequent_df, "winners")


def misra_gries(batches: Iterable[Iterable[Hashable]], num_counters: int) -> Counter:
    """Summarize n items in up to `num_counters` counts, each low by at most n / (num_counters + 1)."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > num_counters:
            decrement = nlargest(num_counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - decrement for item, n in summary.items() if n > decrement}
            )
    return summary


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's `digest` and `claim`, a sort key of its id and a unique tiebreaker."""
    sort_key = struct("doc_id", monotonically_increasing_id().alias("row")).alias(
        "claim"
    )
    return materialize(
        docs.select(text_digest("text").alias("digest"), sort_key), "digests"
    )
