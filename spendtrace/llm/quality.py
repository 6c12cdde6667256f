"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel over the standardised statistics with a
fixed-width linear model. Each partition computes partial sums of the normal equations, and the
small system is solved once. Isotonic regression then maps ridge scores to probabilities. It is
fitted to leave-one-out scores, which have a closed form for ridge regression, so both steps can use
every labelled row without leaking labels into the calibration. No sampling is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from spendtrace.llm.batches import to_matrix, map_column, sum_partitions
from spendtrace.llm.text_statistics import STATISTICS, text_statistics
from spendtrace.storage.scratch import materialize

NUM_FEATURES = 512
RIDGE_PENALTY = 0.03
SCORE_RANGE = (-0.5, 1.5)
SCORE_BINS = 2000
ROWS_PER_BLOCK = 2048
# Floor the standard deviation so that near-constant statistics don't amplify small differences.
MIN_DEVIATION = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, features: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map for the kernel exp(-|x - y|^2 / 2d) on d standardised statistics."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(mean), features // 2)
        )
        return cls(mean, samples / (stddev[:, None] * np.sqrt(len(mean))))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with an isotonic curve to calibrate the scores."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from a `text_statistics` column."""

        def predict(vectors: pa.Array) -> pa.Array:
            rows = to_matrix(vectors, len(STATISTICS))
            blocks = np.array_split(rows, len(rows) // ROWS_PER_BLOCK + 1)
            scores = np.concatenate(
                [self.features(block) @ self.weights for block in blocks]
            )
            return pa.array(
                np.interp(scores, self.ridge_scores, self.probabilities).clip(0, 1)
            )

        return map_column(statistics, predict, "double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` (`doc_id`, `label`) and return each row's `doc_id` and `score` in [0, 1].

    Labels other than 0 and 1, or without a matching document, are ignored. Multiple labels for an
    id are averaged. Null and empty texts are scored like any other. With no labels, scores are 0.5.
    """
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    doc_stats = materialize(doc_stats, "statistics")
    valid_labels = labels.filter(col("label").isin(0, 1))
    targets = materialize(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label")), "labels"
    )
    model = fit_quality_model(
        materialize(doc_stats.join(targets, "doc_id"), "examples")
    )
    return doc_stats.select(
        "doc_id", model.probability(col("statistics")).alias("score")
    )


def fit_quality_model(
    examples: DataFrame,
    features: int = NUM_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `statistics` and `label` in three passes. `features` must be even."""
    examples = examples.select("statistics", col("label").cast("double")).dropna()

    def accumulate_moments(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for x, _ in _iter_blocks(batch):
            sums += [(x**power).sum(axis=0) for power in range(3)]

    count, total, sum_squares = sum_partitions(
        examples, accumulate_moments, (3, len(STATISTICS))
    )
    mean = total / count.clip(1)
    stddev = np.sqrt((sum_squares / count.clip(1) - mean**2).clip(MIN_DEVIATION**2))
    feature_map = FourierFeatures.draw(mean, stddev, features, seed)
    if not count.any():
        return QualityModel(
            feature_map, np.zeros(features), np.zeros(1), np.full(1, 0.5)
        )

    def accumulate_equations(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for x, y in _iter_blocks(batch):
            z = feature_map(x)
            sums += z.T @ np.column_stack([z, y])

    normal_equations = sum_partitions(
        examples, accumulate_equations, (features, features + 1)
    )
    inverse = np.linalg.inv(normal_equations[:, :-1] + ridge_penalty * np.eye(features))
    weights = inverse @ normal_equations[:, -1]

    def accumulate_bins(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for x, y in _iter_blocks(batch):
            z = feature_map(x)
            leverage = (z @ inverse * z).sum(axis=1)
            loo_scores = (z @ weights - leverage * y) / (1 - leverage)
            bins = np.digitize(loo_scores, np.linspace(*SCORE_RANGE, SCORE_BINS - 1))
            np.add.at(sums, bins, np.column_stack([np.ones_like(y), loo_scores, y]))

    calibration_bins = sum_partitions(examples, accumulate_bins, (SCORE_BINS, 3))
    return QualityModel(feature_map, weights, *fit_isotonic_curve(calibration_bins))


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return mean scores and non-decreasing mean labels by pooling adjacent violators (PAVA).

    Each row of `bins` holds a count, a score sum and a label sum. Rows must be sorted by score.
    """
    pools = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(batch), ROWS_PER_BLOCK):
        block = batch.slice(start, ROWS_PER_BLOCK)
        statistics = to_matrix(block["statistics"], len(STATISTICS)).astype(float)
        yield statistics, block["label"].to_numpy()
