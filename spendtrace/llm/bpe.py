"""Byte-level BPE implemented with Spark higher-order functions, matching tiktoken's output.

Text is pre-tokenized into words with a regex, then split further at byte boundaries that no token
can span. Each word starts as single-byte tokens, and the lowest-ranked adjacent pair is merged
until no merges remain. Decoding concatenates the bytes of each token.

Words are deduplicated before merging, and document text is never shuffled. The most frequent words
in the corpus are encoded once and broadcast in a size-limited cache. Uncached words are encoded
once per document they appear in. Both paths produce the same token ids.
"""

import base64
import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    from_json,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
    zip_with,
)

from spendtrace.llm.batches import Batches, map_batches, map_texts, iter_text_slices
from spendtrace.llm.columns import let, sanitize_text
from spendtrace.llm.word_split import split_words
from spendtrace.llm.word_table import ID_LIST_TYPE, WordTable
from spendtrace.storage.scratch import materialize

# Entry count and word length limits keep the broadcast cache under 180 MB (usually a fifth of that).
MAX_CACHED_WORDS = 1 << 20
MAX_CACHED_WORD_BYTES = 32
# Merging in Spark is quadratic in word length, so longer words use the heap-based implementation.
MAX_FOLDED_WORD_BYTES = 512
# A lookup needs about 30x its input size in memory, in addition to the broadcast cache.
LOOKUP_BATCH_BYTES = 1 << 20

RANK_BUCKETS = 1 << 14
FIELD_BITS = 20
RANK_SHIFT = 2 * FIELD_BITS
NO_TOKEN = (1 << FIELD_BITS) - 1

_LOOKUP_RESULT_SCHEMA = (
    "struct<runs: array<array<int>>, gaps: array<int>, rare: array<binary>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to token id. The id is also the rank: lower ranks merge first."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if max(ranks.values()) >= NO_TOKEN or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                f"{path} must rank every single byte, and no token above {NO_TOKEN}"
            )
        return cls(ranks)

    @cached_property
    def merges(self) -> dict[int, list[int]]:
        """Mapping from each token id reachable by merging to the pair of ids that produces it.

        The pair is unique because a token's bytes merge the same way in a word as in isolation.
        """
        splits = {
            rank: merge_with_heap(t, self.ranks, len(t) - 1)
            for t, rank in self.ranks.items()
        }
        return {rank: pair for rank, pair in splits.items() if len(pair) == 2}

    @property
    def unreachable(self) -> list[bytes]:
        """Tokens that cannot be produced by merging. These only match whole words."""
        return [
            t
            for t, rank in self.ranks.items()
            if len(t) > 1 and rank not in self.merges
        ]

    @cached_property
    def joinable(self) -> np.ndarray:
        """Byte-pair mask that is false where splitting a word leaves its token ids unchanged."""
        joinable = np.full(256 * 256, bool(self.unreachable))
        joinable[
            list({256 * a + b for token in self.ranks for a, b in pairwise(token)})
        ] = True
        return joinable


def encode(
    docs: DataFrame, vocabulary: Vocabulary, shared_words: int = MAX_CACHED_WORDS
) -> DataFrame:
    """Return `doc_id` and token `ids` per row, without special tokens. Empty text yields no ids."""
    sc = docs.sparkSession.sparkContext
    word_counts = _count_words(docs, vocabulary.joinable)
    ranks_only_vocab = Vocabulary(vocabulary.ranks)
    lookup_bc = sc.broadcast(
        (_build_word_cache(word_counts, vocabulary, shared_words), ranks_only_vocab)
    )
    pa.default_memory_pool().release_unused()

    def fill_gaps(rare_ids: Column) -> Column:
        interleaved = zip_with(
            "runs", "gaps", lambda run, gap: array(run, get(rare_ids, gap))
        )
        return flatten(array_compact(flatten(interleaved)))

    lookup = map_texts(
        "text",
        lambda t: _look_up_token_ids(t, *lookup_bc.value),
        _LOOKUP_RESULT_SCHEMA,
        LOOKUP_BATCH_BYTES,
    )
    lookup_df = docs.select("doc_id", lookup.alias("found")).select("doc_id", "found.*")
    ids = let(apply_bpe_merges(col("rare"), vocabulary), fill_gaps)
    return lookup_df.select("doc_id", ids.alias("ids"))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, skipping null and unknown ids."""
    base64_tokens = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    tokens_by_id = _large_literal(base64_tokens, "array<binary>")
    # array_join only accepts strings. Binary/string casts are safe as they skip UTF-8 validation.
    tokens = transform(ids, lambda token_id: get(tokens_by_id, token_id).cast("string"))
    return array_join(tokens, "").cast("binary")


def apply_bpe_merges(words: Column, vocabulary: Vocabulary) -> Column:
    """Return the token ids for each word in an array of binary words.

    A word is represented as an array of parts between two sentinels. Each part packs three bit
    fields into one integer: the rank of merging with the next part, its position, and its token id.
    The minimum is therefore the leftmost lowest-ranked part, or the first sentinel if no merges remain.
    """
    byte_ids = _large_literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )
    sentinel = array(lit(NO_TOKEN).cast("long"))

    def encode_words(rank_map: Column) -> Column:
        def get_rank_field(left: Column, right: Column) -> Column:
            bucket = left.bitwiseXOR(right).bitwiseAND(RANK_BUCKETS - 1).cast("int")
            rank = get(rank_map, bucket)[shiftleft(left, FIELD_BITS).bitwiseOR(right)]
            return shiftleft(coalesce(rank, lit(NO_TOKEN)), RANK_SHIFT)

        def pack_parts(ids: Column) -> Column:
            def pack_part(token_id: Column, index: Column) -> Column:
                position_and_id = shiftleft(index.cast("long"), FIELD_BITS).bitwiseOR(
                    token_id
                )
                return get_rank_field(token_id, get(ids, index + 1)).bitwiseOR(
                    position_and_id
                )

            return transform(ids, pack_part)

        def merge_middle_pair(window: Column) -> Column:
            merged_id = shiftright(window[1], RANK_SHIFT)
            prev_id, next_id = (window[index].bitwiseAND(NO_TOKEN) for index in (0, 3))
            position_and_id = (
                window[1].bitwiseAND(NO_TOKEN << FIELD_BITS).bitwiseOR(merged_id)
            )
            return array(
                get_rank_field(prev_id, merged_id).bitwiseOR(
                    window[0].bitwiseAND((1 << RANK_SHIFT) - 1)
                ),
                get_rank_field(merged_id, next_id).bitwiseOR(position_and_id),
            )

        def merge_at(parts: Column, index: Column) -> Column:
            replacement = let(F.slice(parts, index, 4), merge_middle_pair)
            head = F.slice(parts, 1, index - 1)
            tail = F.slice(parts, index + 3, F.size(parts))
            return when(index == 0, parts).otherwise(
                flatten(array(head, replacement, tail))
            )

        def merge_lowest_rank(parts: Column, _: Column) -> Column:
            min_index = array_position(parts, array_min(parts)).cast("int") - 1
            return let(min_index, lambda index: merge_at(parts, index))

        def unpack_ids(parts: Column) -> Column:
            inner_parts = F.slice(parts, 2, F.size(parts) - 2)
            return transform(
                inner_parts, lambda part: part.bitwiseAND(NO_TOKEN).cast("int")
            )

        def merge_tokens(ids: Column) -> Column:
            initial_parts = let(concat(sentinel, ids, sentinel), pack_parts)
            return aggregate(ids, initial_parts, merge_lowest_rank, unpack_ids)

        def encode_word(word: Column) -> Column:
            single_bytes = split(F.decode(word, "ISO-8859-1"), "")
            return let(
                transform(single_bytes, lambda byte: byte_ids[F.ascii(byte)]),
                merge_tokens,
            )

        return transform(words, encode_word)

    return let(_build_rank_map(vocabulary), encode_words)


def merge_with_heap(
    word: bytes, ranks: dict[bytes, int], max_token_bytes: int
) -> list[int]:
    """Encode a word like `apply_bpe_merges` in O(n log n), limiting tokens to `max_token_bytes`."""
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < size:
            stop = ends[ends[start]]
            if stop - start <= max_token_bytes and word[start:stop] in ranks:
                heapq.heappush(
                    heap, (ranks[word[start:stop]], start, ends[start], stop)
                )

    for position in range(size):
        push_candidate(position)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == stop:
            ends[start], ends[middle], prev_starts[stop] = stop, None, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def _large_literal(value: list, schema: str) -> Column:
    """Build a large constant from JSON, which Spark parses into a single literal during planning."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a literal of merge ranks, bucketed because Spark map lookups are linear scans."""
    buckets = [{} for _ in range(RANK_BUCKETS)]
    for rank, (left, right) in vocabulary.merges.items():
        buckets[(left ^ right) % RANK_BUCKETS][left << FIELD_BITS | right] = rank
    return _large_literal(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )


def _count_words(docs: DataFrame, joinable: np.ndarray) -> DataFrame:
    """Return the `count` of each `word` that is short enough to cache."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                words, _ = split_words(batch["text"][text_slice], joinable)
                yield pa.record_batch(
                    [words.dictionary, np.bincount(words.indices)], ["word", "n"]
                )

    texts = docs.select(sanitize_text("text").alias("text"))
    partial_counts = map_batches(texts, count_batch_words, "word binary, n long")
    cacheable_df = partial_counts.filter(octet_length("word") <= MAX_CACHED_WORD_BYTES)
    return cacheable_df.groupBy("word").agg(F.sum("n").alias("count"))


def _build_word_cache(
    word_counts: DataFrame, vocabulary: Vocabulary, capacity: int
) -> WordTable:
    """Build a token id cache of up to `capacity` frequent words plus all unreachable tokens."""
    # Hashing breaks ties among the many equally rare words. Fewer than 4,096 levels are collected.
    level = floor(log2("count") * 4) * 16 + pmod(F.hash("word"), 16)
    word_levels = materialize(word_counts.select("word", level.alias("level")), "words")
    histogram = sorted(word_levels.groupBy("level").count().collect(), reverse=True)
    over_capacity = np.cumsum([size for _, size in histogram]) > capacity
    cutoff_level = (
        histogram[over_capacity.argmax()].level if over_capacity.any() else -1
    )
    ids = apply_bpe_merges(array("word"), vocabulary)[0].alias("ids")
    encoded = (
        word_levels.filter(col("level") > cutoff_level).select("word", ids).toArrow()
    )

    unreachable = [
        {"word": token, "ids": [vocabulary.ranks[token]]}
        for token in vocabulary.unreachable
    ]
    schema = pa.schema({"word": pa.binary(), "ids": ID_LIST_TYPE})
    entries = pa.concat_tables(
        [encoded.cast(schema), pa.Table.from_pylist(unreachable, schema)]
    )
    return WordTable(*(column.combine_chunks() for column in entries.columns))


def _look_up_token_ids(
    texts: pa.Array, cache: WordTable, vocabulary: Vocabulary
) -> pa.StructArray:
    """Split each text into `runs` of resolved ids, separated by `gaps` that index its `rare` words."""
    words, text_offsets = split_words(texts, vocabulary.joinable)
    rows, uncached_words = cache.locate(words.dictionary)
    rows = rows[words.indices.to_numpy()]
    is_long = pc.binary_length(uncached_words).to_numpy() > MAX_FOLDED_WORD_BYTES
    uncached_ids = [()] * len(uncached_words)
    for row in np.flatnonzero(is_long):
        word = uncached_words[row].as_py()
        uncached_ids[row] = merge_with_heap(word, vocabulary.ranks, len(word))
    resolved_ids = pa.concat_arrays(
        [cache.ids, pa.array(uncached_ids, ID_LIST_TYPE)]
    ).take(rows)

    gaps = np.flatnonzero(rows >= len(cache))
    gaps = gaps[~is_long[rows[gaps] - len(cache)]]
    gap_text_idx = np.searchsorted(text_offsets, gaps, side="right") - 1
    text_idx = np.arange(len(text_offsets))
    rare_keys, rare_idx = np.unique(
        gap_text_idx << 32 | rows[gaps] - len(cache), return_inverse=True
    )
    gap_offsets = np.searchsorted(gap_text_idx, text_idx)
    rare_offsets = np.searchsorted(rare_keys >> 32, text_idx)

    def make_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    runs = make_list_array(
        resolved_ids.offsets.to_numpy()[np.sort(np.concatenate([text_offsets, gaps]))],
        resolved_ids.values,
    )
    columns = {
        "runs": make_list_array(gap_offsets + text_idx, runs),
        "gaps": make_list_array(
            gap_offsets, pa.array(rare_idx - rare_offsets[gap_text_idx], pa.int32())
        ),
        "rare": make_list_array(
            rare_offsets, uncached_words.take(rare_keys & 0xFFFFFFFF)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
