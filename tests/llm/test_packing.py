"""Tests for sequence packing against the reference tokenizer and naive first-fit bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendtrace.llm import packing, queries, tokenizing
from spendtrace.llm.tables import get_tokenizer_path
from spendtrace.session import create_literal_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_chunks(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def reference_first_fit(lengths, capacity):
    bin_loads = [0] * len(lengths)
    for length in lengths:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        )
        yield bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += length


def get_contiguous_fill_lengths(chunks):
    fill_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == fill_lengths[chunk.sequence_id]
        fill_lengths[chunk.sequence_id] += chunk.length
    return fill_lengths


@pytest.mark.parametrize("items", [1, 2, 5, 64, 300])
def test_capacity_tree_matches_first_fit(items):
    lengths = random.Random(items).choices(range(1, 21), k=items)
    tree = packing.CapacityTree(items, 20)
    assert [tree.place(length) for length in lengths] == list(
        reference_first_fit(lengths, 20)
    )
    with pytest.raises(ValueError, match="room for 21"):
        tree.place(21)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered", [0, 10**6])
def test_word_cache_does_not_change_token_ids(name, remembered, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", remembered)
    texts = [text or "" for _, text in make_edge_case_rows(500)]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    batch_tokenizer = tokenizing.BatchTokenizer(get_tokenizer_path(name))
    for offset in (7, 0, 3):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[offset:]
        ]
        assert batch_tokenizer.encode(pa.array(texts)[offset:]).to_pylist() == expected


def test_packs_longest_first_and_breaks_ties_by_id(spark):
    rows = [(1, 0, 3), (2, 0, 6), (3, 0, 5), (4, 0, 5), (5, 0, 1)]
    chunks_df = create_literal_df(spark, rows, "doc_id long, start long, length long")
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "'kept' group", "9 offset"), 1, 10
    )
    assert_rows_equal(
        packed_df.select("doc_id", "sequence_id", "offset"),
        [(2, 0, 0), (1, 0, 6), (5, 0, 9), (3, 1, 0), (4, 1, 5)],
    )
    assert packed_df.first().group == "kept"


def test_edge_case_tokens_are_packed_once_regardless_of_partitioning(spark, path):
    def pack(partitions):
        docs = with_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows(), partitions)
        )
        return packing.pack_pieces(packing.tokenize_and_split(docs, path, 64), 5, 64)

    packed_df = pack(1)
    assert_rows_equal(packed_df, pack(4))
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        reference_chunks(make_edge_case_rows(), path, 64)
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64).collect()
    }
    assert get_contiguous_fill_lengths(chunks) == {
        key: row.n_tokens for key, row in sequences.items()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert row.ids[4 * row.n_tokens :] == bytes(4 * padding)


@pytest.mark.parametrize("content", ["id", "7L"], ids=["a shared id", "a repeated row"])
def test_duplicate_ids_and_rows_are_distributed_across_groups(
    spark, monkeypatch, content
):
    monkeypatch.setattr(packing, "COPIES_PER_BUNDLE", 16)
    chunks_df = spark.range(5000).selectExpr(
        "CAST(NULL AS long) doc_id", "0L start", "3L length", f"{content} AS checksum"
    )
    packed_chunks = packing.pack_pieces(chunks_df, 10, 64).collect()
    group_sizes = Counter(chunk.sequence_id >> 32 for chunk in packed_chunks)
    assert sum(get_contiguous_fill_lengths(packed_chunks).values()) == 3 * 5000
    assert max(group_sizes.values()) < 1000


def test_all_distinct_hint_does_not_change_placement(spark):
    chunks_df = spark.range(300).selectExpr(
        "id doc_id", "0L start", "id % 60 + 1 length"
    )
    chunks_df = chunks_df.selectExpr(
        "*", "1 piece", "2 copies", "3 count", "4 first_copy", "5 `a.b`"
    )
    assert_rows_equal(
        packing.pack_pieces(chunks_df, 4, 64, all_distinct=True),
        packing.pack_pieces(chunks_df, 4, 64),
    )


def test_packs_corpus_with_under_one_percent_padding(spark, medium_dir, path):
    chunks = queries.packed_pieces(spark, medium_dir).collect()
    expected_chunks = reference_chunks(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), path, 2048
    )
    assert_rows_equal(
        [chunk[:5] for chunk in chunks],
        [
            (*span, zlib.crc32(ids), num_tokens)
            for *span, num_tokens, ids in expected_chunks
        ],
    )
    fill_lengths = list(get_contiguous_fill_lengths(chunks).values())
    assert 0.99 * 2048 < np.mean(fill_lengths) <= max(fill_lengths) <= 2048


def test_empty_input_returns_no_chunks(spark, path):
    assert packing.pack_documents(create_documents_df(spark, []), path).isEmpty()
