"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from spendtrace.llm import bpe, queries
from spendtrace.llm.tables import get_tokenizer_path
from spendtrace.llm.word_split import SPLIT_PATTERN, split_words
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, evaluate_expression


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(get_tokenizer_path(queries.BYTE_PAIR_RANKS))


def build_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def generate_random_text_rows():
    rng = random.Random(0)
    fragments = [*"aaeestdm'  \n\t1.=é語😀\xa0 \x1f²", "ll", "re", "ve", "the"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    long_words = [
        "a" * 512,
        "a" * 513,
        " " * 9001,
        "".join(rng.choices("abcdeé", k=100_000)),
    ]
    return list(
        enumerate([*texts, *long_words, "zq " + long_words[1] + " zq qz zq"], start=100)
    )


EDGE_CASE_FRAGMENTS = strategies.sampled_from(
    [*"'stmdl  \n1.é\xa0", "re", "'ve", "'l", "'s"]
)
CHARACTERS = EDGE_CASE_FRAGMENTS | strategies.text(max_size=1)


@settings(max_examples=500, deadline=None, database=None)
@given(strategies.lists(strategies.lists(CHARACTERS).map("".join)))
def test_split_words_matches_regex(texts):
    words, offsets = split_words(pa.array(texts, pa.string()), np.ones(256 * 256, bool))
    actual = [
        words[start:stop].cast(pa.string()).to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("name", "shared_words"),
    [("byte_bpe_50k.tiktoken", 0), ("byte_bpe_multi_50k.tiktoken", 300)],
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name, shared_words):
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path(name))
    rows = make_edge_case_rows() + generate_random_text_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    reference_encode = build_reference_encoder(vocabulary)
    encoded_df = bpe.encode(docs, vocabulary, shared_words=shared_words)
    assert_rows_equal(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)),
        [
            (doc_id, reference_encode(text), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_whole_word_token_is_used_even_if_unreachable_by_merges(spark):
    vocabulary = bpe.Vocabulary(
        {bytes([b]): b for b in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    docs = create_documents_df(spark, [(1, "xyz"), (2, "xyzaaa")])
    assert_rows_equal(
        bpe.encode(docs, vocabulary), [(1, [257]), (2, [*b"xyz", 256, 97])]
    )
    assert bpe.encode(docs.limit(0), vocabulary).isEmpty()
    token_id_lists = [[195], [], [97, None, -1, 999, 256], None]
    decoded = evaluate_expression(
        spark, bpe.decode(col("x"), vocabulary), "array<int>", token_id_lists
    )
    assert decoded == [b"\xc3", b"", b"aaa", None]


def test_query_hashes_token_ids_and_decoded_text(spark, small_dir, vocabulary):
    reference_encode = build_reference_encoder(vocabulary)

    def build_expected_row(doc_id, text):
        digests = (
            sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, reference_encode(text))), text)
        )
        return doc_id, len(reference_encode(text)), *digests

    assert_rows_equal(
        queries.byte_pair_round_trip(spark, small_dir),
        [
            build_expected_row(*row)
            for row in read_stored_rows(small_dir, "documents", "doc_id", "text")
        ],
    )
