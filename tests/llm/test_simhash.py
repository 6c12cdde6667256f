"""Tests for SimHash and the trie self-join against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spendtrace.llm import hamming_trie, queries, simhash
from spendtrace.session import create_literal_df
from tests.llm.support import (
    write_corpus_folder,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

NEAR_DUPLICATE_ROWS = [
    (5000 - n, f"{generate_text(9, 600)} {generate_text(n, n % 9)}") for n in range(60)
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_pairs_brute_force(fingerprints, max_bits):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits}


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def generate_clustered_fingerprints():
    """Generate random values, bit-flip chains over all 64 bits, and a cluster sharing a long prefix."""
    rng = random.Random(0)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [0xABC << 52 | rng.getrandbits(11) << 40 for _ in range(150)]
    return np.array(sorted(set(fingerprints)), np.uint64)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_trie_traversal_finds_each_close_pair_once(monkeypatch, max_bits):
    monkeypatch.setattr(hamming_trie, "PAIRS_AT_ONCE", 500)
    trie = hamming_trie.Trie(generate_clustered_fingerprints())
    pair_indices = np.hstack(
        [np.array(pair) for pair in hamming_trie.find_close_pairs(trie, trie, max_bits)]
    )
    actual_pairs = sorted(map(tuple, trie.values[pair_indices].T.tolist()))
    assert actual_pairs == sorted(
        find_pairs_brute_force(trie.values.tolist(), max_bits)
    )


def test_splitting_large_subtrees_preserves_connected_components(hostile_session):
    fingerprints = generate_clustered_fingerprints().view(np.int64).tolist()
    fingerprints_df = create_literal_df(
        hostile_session, [(value,) for value in fingerprints], "value long"
    )
    edges = hamming_trie.find_spanning_edges(
        fingerprints_df, 2, subtree_size=60
    ).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_brute_force(fingerprints, 2)
    )


def test_query_matches_brute_force(spark, small_dir, tmp_path):
    corpus = [
        (1000 + n, text)
        for n, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    ]
    rows = make_edge_case_rows() + NEAR_DUPLICATE_ROWS + corpus
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = groups(fingerprints, find_pairs_brute_force(fingerprints, 2))
    assert max(map(len, components.values())) > 10

    def get_component_id(fingerprint):
        return min(
            (
                n
                for n, v in doc_fingerprints
                if v in components[fingerprint] and n is not None
            ),
            default=None,
        )

    data_dir = write_corpus_folder(
        tmp_path, documents=with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in doc_fingerprints
    ]
    assert_rows_equal(queries.near_copies(spark, data_dir), expected)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(hostile_session):
    retained_rows = [
        (1, None),
        (5, generate_text(1)),
        (5, generate_text(2)),
        (None, generate_text(3)),
    ]
    duplicate_rows = [
        (2, ""),
        (5, generate_text(1)),
        (7, generate_text(1).upper()),
        (None, generate_text(2)),
        (None, generate_text(3)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(hostile_session, retained_rows + duplicate_rows)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), retained_rows)


def test_frequent_duplicates_are_labelled_without_shuffle(hostile_session):
    rows = [(n, generate_text(n if n % 3 else 0)) for n in range(90)]
    labelled_df = simhash.find_near_duplicates(
        create_documents_df(hostile_session, rows)
    )
    labelled_rows = labelled_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    assert {row.doc_id: row.component_id for row in labelled_rows} == {
        n: n if n % 3 else 0 for n in range(90)
    }
    assert len({row.task for row in labelled_rows if row.component_id == 0}) > 1


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).isEmpty()
