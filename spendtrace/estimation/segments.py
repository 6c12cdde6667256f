"""Customer segmentation with k-means on log recency, frequency and monetary (RFM) features.

Lloyd's algorithm runs as Spark aggregations, initialized from revenue quantile groups. Unlike
random initialization, this gives the same segments regardless of partitioning, and their
within-cluster variance is never higher than that of the initial quantile groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from spendtrace.functions.columns import exprs
from spendtrace.operators.customer_value import with_rank_scores
from spendtrace.session import create_literal_df
from spendtrace.storage.files import VersionedFolder
from spendtrace.storage.scratch import cached

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

_LOG_FEATURE_EXPRS = tuple(
    f"log1p(greatest(double({column}), 0))" for column in RFM_COLUMNS
)
_SCALED_FEATURE_COLUMNS = tuple(f"{column}_axis" for column in RFM_COLUMNS)
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)
# Round fitted parameters so that they don't depend on floating-point summation order.
_ROUNDING_DIGITS = 8

Point = Sequence[float]


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and cluster centroids, ordered by segment number."""

    means: Point
    deviations: Point
    centres: Sequence[Point]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the `segment` of the nearest centroid to a DataFrame with the RFM columns."""
        points = _standardise_features(customers, self.means, self.deviations)
        return points.select(
            *customers.columns, *exprs(segment=_nearest_centroid_sql(self.centres))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table in a new version under `path`."""
        row = (self.means, self.deviations, self.centres)
        create_literal_df(spark, [row], _MODEL_SCHEMA).write.parquet(
            VersionedFolder(spark, path).new()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load the latest model version saved under `path`."""
        version_path = VersionedFolder(spark, path).current()
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(version_path).first())


def fit_segments(
    customers: DataFrame,
    num_segments: int = 5,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> SegmentModel:
    """Fit k-means on customers' RFM features, numbering segments by ascending revenue.

    The fit converges when another iteration would reassign at most a `tolerance` fraction of the
    customers. Raises `ConvergenceError` if that takes more than `max_passes` iterations.
    """
    means, stddevs = customers.selectExpr(
        _rounded_aggregates_sql("avg", _LOG_FEATURE_EXPRS),
        _rounded_aggregates_sql("stddev_pop", _LOG_FEATURE_EXPRS),
    ).first()
    scored = with_rank_scores(customers, {"start": "monetary"}, num_segments)
    with cached(
        _standardise_features(scored, means, stddevs).select(
            *_SCALED_FEATURE_COLUMNS, "start"
        )
    ) as points:
        initial_groups = (
            points.groupBy("start")
            .agg(*exprs(centre=_rounded_aggregates_sql("avg", _SCALED_FEATURE_COLUMNS)))
            .collect()
        )
        centroids = [group.centre for group in sorted(initial_groups)]
        clusters = _clusters(points, centroids, "start")
        for _ in range(max_passes):
            next_centroids = _update_centroids(points, clusters, num_segments)
            next_clusters = _clusters(
                points, next_centroids, _nearest_centroid_sql(centroids)
            )
            num_reassigned = sum(cluster.moved for cluster in next_clusters)
            same_cluster_count = len(next_centroids) == len(clusters) == len(centroids)
            if same_cluster_count and num_reassigned <= tolerance * sum(
                cluster.size for cluster in next_clusters
            ):
                break
            centroids, clusters = next_centroids, next_clusters
        else:
            raise ConvergenceError(
                f"The segments did not settle in {max_passes} passes"
            )
    by_revenue = sorted(clusters, key=lambda cluster: cluster.centre[::-1])
    return SegmentModel(
        means, stddevs, [centroids[cluster.number - 1] for cluster in by_revenue]
    )


def _clusters(
    points: DataFrame, centroids: Sequence[Point], previous_cluster_sql: str
) -> list[Row]:
    """Assign each point to its nearest centroid and return per-cluster statistics."""
    summary_exprs = exprs(
        centre=_rounded_aggregates_sql("avg", _SCALED_FEATURE_COLUMNS),
        size="count(*)",
        moved=f"count_if(number != {previous_cluster_sql})",
    )
    assignments = points.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} AS number"
    )
    return sorted(assignments.groupBy("number").agg(*summary_exprs).collect())


def _update_centroids(
    points: DataFrame, clusters: Sequence[Row], num_segments: int
) -> list[Point]:
    """Return the cluster means, adding the farthest point as a centroid if there are too few."""
    centroids = [cluster.centre for cluster in clusters]
    if 0 < len(centroids) < num_segments:
        candidate_sql = f"struct(array_min({_squared_distances_sql(centroids)}), array({', '.join(_SCALED_FEATURE_COLUMNS)}))"
        squared_distance, farthest_point = points.selectExpr(
            f"max({candidate_sql})"
        ).first()[0]
        if squared_distance > 10**-_ROUNDING_DIGITS:
            centroids.append(farthest_point)
    return centroids


def _standardise_features(
    customers: DataFrame, means: Point, stddevs: Point
) -> DataFrame:
    scaled_exprs = {
        name: f"({log_expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, log_expr, mean, stddev in zip(
            _SCALED_FEATURE_COLUMNS, _LOG_FEATURE_EXPRS, means, stddevs, strict=True
        )
    }
    return customers.select("*", *exprs(**scaled_exprs))


def _rounded_aggregates_sql(agg_func: str, expressions: Sequence[str]) -> str:
    rounded = ", ".join(
        f"round({agg_func}({expr}), {_ROUNDING_DIGITS})" for expr in expressions
    )
    return f"array({rounded})"


def _squared_distances_sql(centroids: Sequence[Point]) -> str:
    """Return SQL for an array of squared Euclidean distances, one per centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({column} - ({coord!r}D), 2)"
            for column, coord in zip(_SCALED_FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"


def _nearest_centroid_sql(centroids: Sequence[Point]) -> str:
    """Return SQL for the 1-based index of the nearest centroid."""
    distances = _squared_distances_sql(centroids)
    return f"int(array_position({distances}, array_min({distances})))"
