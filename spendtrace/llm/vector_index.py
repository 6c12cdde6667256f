"""An inverted file (IVF) vector index, stored as a table of column blocks.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and
split into shards of bounded size, so small lists share a shard and a very large one spans several.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from spendtrace.llm.batches import to_matrix, map_column
from spendtrace.llm.dimension_scan import COLUMNS_PER_BLOCK, Vectors, normalize_vectors
from spendtrace.storage.scratch import materialize

# Limits are in elements (vectors times dimensions), so they hold for any dimensionality.
SAMPLE_CELLS = 1 << 22
SHARD_CELLS = 1 << 19
SAMPLE_PER_LIST = 16
VECTORS_PER_STRIPE = 256
KMEANS_PASSES = 8

BLOCK_SCHEMA = (
    "shard long, list long, ids binary, originals binary, column_blocks binary"
)


@dataclass(frozen=True)
class IndexLayout:
    """The index metadata that tasks need. Its size is bounded by the training sample size."""

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    shard_size: int

    def lists_by_nearness(self, query: np.ndarray) -> np.ndarray:
        """Return all list ids in descending order of centroid similarity to the query."""
        return np.argsort(-(self.centroids @ query), kind="stable")

    def route(
        self, query: np.ndarray, n_probes: int, min_vectors: int
    ) -> dict[int, list[int]]:
        """Group the nearest `n_probes` lists by shard, probing more if needed for `min_vectors`."""
        ranked_lists = self.lists_by_nearness(query)
        ends = self.list_sizes.cumsum()
        min_probes = (
            np.searchsorted(self.list_sizes[ranked_lists].cumsum(), min_vectors) + 1
        )
        probed_lists = ranked_lists[: max(n_probes, min_probes)]
        first_shards = (
            ends[probed_lists] - self.list_sizes[probed_lists]
        ) // self.shard_size
        last_shards = (ends[probed_lists] - 1) // self.shard_size
        lists_by_shard = {}
        for list_id, first, last in np.column_stack(
            [probed_lists, first_shards, last_shards]
        ).tolist():
            for shard in range(first, last + 1):
                lists_by_shard.setdefault(shard, []).append(list_id)
        return lists_by_shard


@dataclass(frozen=True)
class VectorIndex:
    """An index's layout, list assignments (`vec_id`, `embedding`, `list`) and stored blocks."""

    layout: IndexLayout
    members: DataFrame
    blocks: DataFrame

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.layout.rotation)


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Return `vec_id` and `embedding` (as doubles) for the rows that are valid for search.

    A valid row has an id and a nonzero vector of length `dimensions` with no null or non-finite
    components. Rows are deduplicated by id, keeping the lexicographically largest vector.
    """
    valid_df = _filter_finite_nonzero(df).filter(size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_index(
    df: DataFrame,
    sample_cells: int = SAMPLE_CELLS,
    shard_cells: int = SHARD_CELLS,
    seed: int = 0,
) -> VectorIndex:
    """Index all vectors of the most common length that pass `filter_valid_vectors`.

    Sampling is only used to train the centroids, on at most `sample_cells` elements.
    """
    length_counts = (
        _filter_finite_nonzero(df).groupBy(size("embedding").alias("size")).count()
    )
    most_common = length_counts.orderBy(desc("count"), "size").first()
    dimensions = most_common["size"] if most_common else 1
    vectors = materialize(filter_valid_vectors(df, dimensions), "vectors")
    n_vectors = vectors.count()
    _, sample = sample_vectors(
        vectors, n_vectors, sample_cells // dimensions + 1, dimensions
    )
    centroids = _spherical_kmeans(
        sample, min(math.isqrt(n_vectors), len(sample) // SAMPLE_PER_LIST + 1)
    )
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    def assign_lists(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                to_matrix(embeddings, dimensions), centroids_bc.value
            )
        )

    assignments = vectors.withColumn(
        "list", map_column(col("embedding"), assign_lists, "long")
    )
    members = materialize(assignments, "lists")
    list_sizes = np.zeros(len(centroids), np.int64)
    for list_id, count in members.groupBy("list").count().collect():
        list_sizes[list_id] = count
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions,) * 2)
    ).Q
    shard_size = (
        math.ceil(shard_cells / dimensions / VECTORS_PER_STRIPE) * VECTORS_PER_STRIPE
    )
    layout = IndexLayout(rotation, centroids, list_sizes, shard_size)
    return VectorIndex(
        layout, members, materialize(_build_blocks(members, layout), "blocks")
    )


def sample_vectors(
    vectors: DataFrame, n_vectors: int, sample_size: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample `sample_size` of the `n_vectors` rows by lowest id hash, returning ids and vectors."""
    id_hash = pmod(xxhash64(lit("sample"), "vec_id"), lit(max(n_vectors, 1)))
    sample = (
        vectors.filter(id_hash < 2 * sample_size + 64)
        .orderBy(id_hash, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), to_matrix(sample["embedding"], dimensions)


def read_blocks(blocks: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, Vectors]]:
    """Deserialize each stored block, yielding its list id and vectors."""
    for row in range(len(blocks)):
        block = blocks.slice(row, 1).to_pylist()[0]
        ids = np.frombuffer(block["ids"], np.int64)
        originals = np.frombuffer(block["originals"], np.float64).reshape(len(ids), -1)
        shape = -1, len(ids), COLUMNS_PER_BLOCK
        columns = np.frombuffer(block["column_blocks"], np.float32).reshape(shape)
        yield block["list"], Vectors(ids, originals, columns)


def _filter_finite_nonzero(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return typed_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _spherical_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to `n_clusters` unit-length centroids. Points are deduplicated after normalization."""
    points = normalize_vectors(sample).astype(np.float32)
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centroids = points[:n_clusters].copy()
    for _ in range(KMEANS_PASSES if len(points) else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids), points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])
    return centroids.astype(np.float64)


def _build_blocks(members: DataFrame, layout: IndexLayout) -> DataFrame:
    """Split the shards into small stripes and build one block per list within each stripe."""
    layout_bc = members.sparkSession.sparkContext.broadcast(layout)

    def assign_stripes(placement_keys: pa.StructArray) -> pa.Array:
        sizes = layout_bc.value.list_sizes
        list_ids, id_hashes = (field.to_numpy() for field in placement_keys.flatten())
        slots = (sizes.cumsum() - sizes)[list_ids] + id_hashes % sizes[list_ids]
        return pa.array(slots // VECTORS_PER_STRIPE)

    def serialize_stripe(key: tuple[pa.Scalar, ...], stripe: pa.Table) -> pa.Table:
        shard = key[0].as_py() * VECTORS_PER_STRIPE // layout_bc.value.shard_size
        stripe = stripe.sort_by("vec_id")
        rotation = layout_bc.value.rotation
        originals = to_matrix(stripe["embedding"], len(rotation))
        vectors = Vectors.rotate(stripe["vec_id"].to_numpy(), originals, rotation)
        blocks = []
        for list_id in stripe["list"].unique().to_pylist():
            block = vectors.take(np.flatnonzero(stripe["list"].to_numpy() == list_id))
            serialized = {
                name: values.tobytes() for name, values in vars(block).items()
            }
            blocks.append({"shard": shard, "list": list_id, **serialized})
        return pa.Table.from_pylist(blocks)

    placement_key = struct("list", xxhash64("vec_id").alias("draw"))
    striped_df = members.withColumn(
        "stripe", map_column(placement_key, assign_stripes, "long")
    )
    return striped_df.groupBy("stripe").applyInArrow(serialize_stripe, BLOCK_SCHEMA)
