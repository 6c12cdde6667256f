"""Near-duplicate detection with SimHash.

Documents whose fingerprints are within a small Hamming distance are linked, and each connected
component forms a group. Only distinct fingerprints are searched, so exact duplicates add no search
cost. Skew-aware joins label very frequent fingerprints and very large groups without shuffling
their rows.

Null or blank text has a fingerprint of zero, which is linked like any other.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, concat_ws, lit, sha2, unhex
from xxhash import xxh64_intdigest

from spendtrace.functions.columns import nulls_last_key
from spendtrace.llm.batches import map_texts, to_python_list
from spendtrace.llm.columns import first_per_key, unique_column_name
from spendtrace.llm.hamming_trie import find_spanning_edges
from spendtrace.operators.components import connected_components
from spendtrace.operators.skew import join_with_skew_handling
from spendtrace.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
# The largest chunk whose per-bit counts fit in a uint16.
SHINGLES_PER_CHUNK = 65535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a 64-bit long) and `component_id` for every row.

    `component_id` is the smallest id in the row's group, and is null only if all its ids are null.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    groups = _group_near_duplicates(fingerprints, col("doc_id"), max_distance)
    return join_with_skew_handling(fingerprints, groups, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last. Rows are keyed by both id and text, so exactly one row per group is kept
    even when ids are duplicated.
    """
    id_and_text = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), "text"
    )
    row_key = unhex(sha2(id_and_text, 256))
    fingerprints = docs.select(
        "doc_id",
        row_key.alias("row_key"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    groups = _group_near_duplicates(
        fingerprints, nulls_last_key("doc_id", "row_key"), max_distance
    )
    key_col = unique_column_name(docs, "row_key")
    retained_keys = groups.filter("own = first").select(
        col("first.row_key").alias(key_col)
    )
    deduplicated = first_per_key(
        docs.withColumn(key_col, row_key), key_col, asc("doc_id")
    )
    return deduplicated.join(retained_keys, key_col, "left_semi").drop(key_col)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Shingles are weighted by
    frequency. A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = (
            _compute_simhash(t, shingle_words)
            for t in to_python_list(texts.cast(pa.binary()))
        )
        return pa.array(np.frombuffer(b"".join(packed), "<i8"))

    return map_texts(text, compute_fingerprints, "long")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _group_near_duplicates(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each `fingerprint` with the minimum `sort_key` of its rows (`own`) and group (`first`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
        "distinct",
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    linked = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    representatives = materialize(
        linked.groupBy("component").agg(F.min("own").alias("first")), "firsts"
    )
    labels = join_with_skew_handling(linked, representatives, "component").select(
        "fingerprint", "first"
    )
    labelled = distinct.join(labels, "fingerprint", "left")
    return materialize(labelled.withColumn("first", coalesce("first", "own")), "groups")
