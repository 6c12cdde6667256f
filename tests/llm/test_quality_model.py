"""Tests for the quality classifier against a closed-form solution and held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendtrace.llm import quality, queries
from spendtrace.llm.columns import in_fold
from spendtrace.llm.tables import read_table
from spendtrace.llm.text_statistics import STATISTICS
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

LABELS_SCHEMA = "doc_id long, label int"


def test_predicts_held_out_labels_accurately(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, medium_dir).collect()
    assert len(rows) == len(read_stored_rows(medium_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.abs(col("quality") - in_fold("doc_id", 5, 0).cast("int"))
    data_dir = write_corpus_folder(
        tmp_path, documents=docs, labels=labels.withColumn("quality", flipped_label)
    )
    assert_rows_equal(
        queries.document_quality(spark, data_dir),
        queries.document_quality(spark, small_dir),
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 5))
    features = quality.FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, seed=1)(
        points
    )
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 10)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_distributed_fit_matches_closed_form_and_scores_are_calibrated(spark):
    rng = np.random.default_rng(0)
    x = np.repeat(rng.uniform(-1, 1, (5000, 1)), len(STATISTICS), axis=1)
    probability = 0.9 - 0.8 * x[:, 0] ** 2
    y = (rng.random(5000) < probability).astype(float)
    rows = zip(x.tolist(), y, probability, strict=True)
    training_df = create_literal_df(
        spark, rows, "statistics array<double>, label double, truth double"
    )
    model = quality.fit_quality_model(training_df.repartition(5), features=64)

    z = model.features(x)
    expected_weights = np.linalg.solve(
        z.T @ z + quality.RIDGE_PENALTY * np.eye(64), z.T @ y
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    error = F.abs(model.probability(col("statistics")) - col("truth"))
    assert np.mean(training_df.select(error).collect()) < 0.03


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    bins = np.array([[1, 0.0, 0], [1, 0.2, 1], [0, 0, 0], [3, 1.2, 0], [2, 1.8, 2]])
    scores, probabilities = quality.fit_isotonic_curve(bins)
    assert [*scores, *probabilities] == pytest.approx([0, 0.35, 0.9, 0, 0.25, 1])


def test_scoring_handles_edge_case_rows_and_invalid_labels(spark):
    # Deliberately corrupt every other text to create low-quality examples.
    texts = [
        generate_text(n) if n % 2 else generate_text(n).replace(" ", "$$$ ")
        for n in range(40)
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    labels = [(100 + n, n % 2) for n in range(38)] * 2 + [
        (None, 1),
        (0, None),
        (1, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scored_rows = quality.score_quality(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert dict(scored_rows)[138] < 0.3 < dict(scored_rows)[139]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_df(spark, [(1, "text"), (2, None)])
    scored_df = quality.score_quality(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert_rows_equal(scored_df, [(1, score), (2, score)])


def test_empty_input_returns_no_scores(spark):
    assert quality.score_quality(
        create_documents_df(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    ).isEmpty()
