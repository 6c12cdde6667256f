"""Tests for nearest neighbour search, measuring recall against brute force."""

import numpy as np
import pytest

from spendtrace.llm import definitions, queries
from spendtrace.llm.dimension_scan import (
    Vectors,
    normalize_vectors,
    find_candidate_pairs,
)
from spendtrace.llm.neighbours import (
    find_nearest_neighbours,
    estimate_probes_for_recall,
)
from spendtrace.llm.tables import SCHEMAS
from spendtrace.llm.vector_index import build_index
from spendtrace.session import create_literal_df
from tests.llm.support import query_table, with_conflicting_columns
from tests.support import assert_rows_equal


def create_embeddings_df(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["embeddings"]).repartition(3)


def test_query_reaches_90_percent_recall_with_exact_scores(spark, large_dir):
    ground_truth = query_table(
        large_dir, "embeddings", definitions.EXACT_NEIGHBOURS_SQL
    ).fetchall()
    actual = sorted(queries.embedding_neighbours(spark, large_dir).collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in ground_truth)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in ground_truth
    }
    hits = [
        (score, exact_scores[q, v])
        for q, _, v, score in actual
        if (q, v) in exact_scores
    ]
    assert len(hits) >= 0.9 * len(ground_truth)
    assert all(score == pytest.approx(expected, rel=1e-12) for score, expected in hits)


def test_clustered_data_needs_few_probes_and_hot_vector_is_sharded(hostile_session):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    vectors = (vectors + rng.normal(0, 0.2, vectors.shape)) * rng.uniform(
        1, 2, (3000, 1)
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(hostile_session, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_cells=40 * 200)
    query_df = embeddings_df.filter("vec_id < 200")
    assert (
        estimate_probes_for_recall(index, query_df, 10, 0.97)
        < len(index.layout.centroids) / 5
    )
    shard_sizes_df = (
        index.blocks.selectExpr("shard", "length(ids) / 8 AS n")
        .groupBy("shard")
        .sum("n")
    )
    assert sum(n for _, n in shard_sizes_df.collect()) == 3000
    assert max(n for _, n in shard_sizes_df.collect()) < 300

    scores = np.einsum("qd,vd->qv", vectors[:200], vectors)
    np.fill_diagonal(scores, -np.inf)
    ground_truth = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :10]
    actual = find_nearest_neighbours(index, query_df, 10).collect()
    assert (
        sum(row.vec_id in ground_truth[row.query_id] for row in actual)
        >= 0.9 * ground_truth.size
    )


def test_duplicate_vectors_return_smallest_ids_excluding_self(spark):
    embeddings_df = create_embeddings_df(
        spark, [(n, [3.0, 4.0] if n % 2 else [-1.0, n / 999]) for n in range(1500)]
    )
    actual_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id IN (3, 999)"), 3
    )
    expected = {3: [1, 5, 7], 999: [1, 3, 5]}
    assert_rows_equal(
        actual_df,
        [
            (q, rank, n, 25)
            for q, ids in expected.items()
            for rank, n in enumerate(ids, 1)
        ],
    )


def test_scan_prunes_most_candidates_early_with_high_recall():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 128)).repeat(50, axis=0) + rng.normal(
        0, 0.4, (1000, 128)
    )
    rotation = np.linalg.qr(rng.normal(size=(128, 128))).Q
    block = Vectors.rotate(np.arange(1000), normalize_vectors(points), rotation)
    scores = block.originals[::10] @ block.originals.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    query_indices, candidate_indices = find_candidate_pairs(
        block.take(block.ids[::10]), thresholds, block
    )
    assert (
        scores[query_indices, candidate_indices] >= thresholds[query_indices]
    ).sum() > 980

    block.column_blocks[1:] = 0
    first_block_matches, _ = find_candidate_pairs(
        block.take(block.ids[::10]), thresholds, block
    )
    assert len(first_block_matches) < 0.1 * scores.size


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0]),
        (3, [2.0, 5]),
        (2, [2.0, -5]),
        (2, [2.0, -5]),
        (1, [-1e-30, 1e30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 2.0, 3.0],
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    )
    embeddings_df = with_conflicting_columns(embeddings_df)
    actual_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert_rows_equal(actual_df, [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 1, -1e-30)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    index = build_index(create_embeddings_df(spark, rows))
    assert find_nearest_neighbours(
        index, create_embeddings_df(spark, [(0, [1.0])]), 5
    ).isEmpty()
    assert find_nearest_neighbours(index, create_embeddings_df(spark, []), 5).isEmpty()
