"""Pack documents into training sequences with first-fit decreasing bin packing.

Each document is split into full-length pieces and a shorter remainder. The pieces are hashed into
groups of bounded size, so that no source, long document, duplicate id or duplicate row causes skew.
Each group is packed independently: longest piece first, into the first sequence with enough space.
A tournament tree over the remaining capacities finds that sequence in logarithmic time.

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spendtrace.llm.batches import Batches, map_batches, iter_text_slices
from spendtrace.llm.columns import sanitize_text
from spendtrace.llm.tokenizing import BatchTokenizer
from spendtrace.session import distribute_package

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
TOKEN_ID_DTYPE = np.dtype("<u4")

DOCUMENTS_PER_GROUP = 4096
TEXT_BYTES_PER_GROUP = 16 << 20
COPIES_PER_BUNDLE = 512


class CapacityTree:
    """A tournament tree over bins, where each node stores the maximum free space in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._free = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and item offset."""
        free, node = self._free, 1
        if free[node] < length:
            raise ValueError(
                f"No sequence of {self._capacity} has room for {length} tokens"
            )
        while node < self._first_leaf:
            node = 2 * node + (free[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - free[node]
        free[node] -= length
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
    seed: int = 0,
) -> DataFrame:
    """Split documents with `tokenize_and_split` and pack them, adding `sequence_id` and `offset`."""
    pieces = tokenize_and_split(docs, tokenizer_path, sequence_length, end_id)
    has_unique_ids = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return pack_pieces(
        pieces,
        estimate_group_count(docs),
        sequence_length,
        seed,
        all_distinct=has_unique_ids,
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `sequence_length`.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and
    `ids`. Null or empty text produces one piece containing only `end_id`. Duplicate rows and rows
    with a null id are processed like any other.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(BatchTokenizer(tokenizer_path))

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids = tokenizer.value.encode(batch["text"][row_slice])
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, sequence_length, end_id
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def estimate_group_count(docs: DataFrame) -> int:
    """Return a group count that bounds the expected documents and text bytes per group."""
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return 1 + max(
        num_docs // DOCUMENTS_PER_GROUP, (total_bytes or 0) // TEXT_BYTES_PER_GROUP
    )


def pack_pieces(
    pieces: DataFrame,
    num_groups: int,
    sequence_length: int = SEQUENCE_LENGTH,
    seed: int = 0,
    all_distinct: bool = False,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Only `doc_id`, `start` and `length` are required. Other columns pass through, but any existing
    placement is overwritten. Ties on length are broken by id, start and the other integer and
    binary columns, so the result depends on the seed and not on the input partitioning.
    Set `all_distinct` if the pieces are known to be unique, to skip the shuffle that counts
    duplicates.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def first_fit_decreasing(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
        bundle_idx = np.repeat(np.arange(len(bundles)), bundles["copies"].to_numpy())
        group_pieces = pa.Table.from_struct_array(bundles["piece"]).take(bundle_idx)
        tiebreakers = [
            "doc_id",
            "start",
            *(c.name for c in group_pieces.schema if _is_sortable_type(c.type)),
        ]
        group_pieces = group_pieces.sort_by(
            [("length", "descending"), *((name, "ascending") for name in tiebreakers)]
        )
        tree = CapacityTree(len(group_pieces), sequence_length)
        bins, offsets = np.array(
            [tree.place(n) for n in group_pieces["length"].to_pylist()]
        ).T
        packed = group_pieces.append_column(
            "sequence_id", pa.array(key[0].as_py() << 32 | bins)
        )
        return packed.append_column("offset", pa.array(offsets))

    distribute_package(pieces.sparkSession)
    group = pmod(xxhash64(lit(seed), "piece", "first_copy"), num_groups).alias("group")
    bucketed = _bundle_duplicate_pieces(pieces, all_distinct).select(
        group, "piece", "copies"
    )
    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return bucketed.groupBy("group").applyInArrow(first_fit_decreasing, schema)


def assemble_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    Token ids are padded to `sequence_length` unless the token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = rpad(ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _bundle_duplicate_pieces(pieces: DataFrame, all_distinct: bool) -> DataFrame:
    """Collapse duplicates of each `piece` into bundles of bounded `copies`, salted by `first_copy`."""
    piece_structs = pieces.selectExpr("struct(*) AS piece", "1L AS count")
    piece_counts = (
        piece_structs if all_distinct else piece_structs.groupBy("piece").count()
    )
    bundle_starts = sequence(lit(0), col("count") - 1, lit(COPIES_PER_BUNDLE))
    copies = least(col("count") - col("first_copy"), lit(COPIES_PER_BUNDLE))
    return piece_counts.withColumn("first_copy", explode(bundle_starts)).withColumn(
        "copies", copies
    )


def _is_sortable_type(kind: pa.DataType) -> bool:
    return pa.types.is_integer(kind) or pa.types.is_binary(kind)


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.ListArray, sequence_length: int, end_id: int
) -> pa.RecordBatch:
    token_counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
    flat_ids = np.insert(
        ids.flatten().to_numpy().astype(TOKEN_ID_DTYPE), token_counts.cumsum(), end_id
    )
    piece_counts = token_counts // sequence_length + 1
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = (
        np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
    ) * sequence_length
    doc_tokens = token_counts[doc_idx] + 1
    length = np.minimum(doc_tokens - start, sequence_length)
    piece_bytes = [
        piece.tobytes() for piece in np.split(flat_ids, length.cumsum())[:-1]
    ]
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            start,
            length,
            doc_tokens,
            pa.array(piece_bytes, pa.binary()),
        ],
        ["doc_id", "start", "length", "doc_tokens", "ids"],
    )
