"""Approximate nearest neighbour search by maximum inner product.

Each query probes the inverted lists of its nearest centroids, which are searched with an adaptive
dimension scan. Both the queries and the index can be arbitrarily large: each task handles one shard
and one bounded batch of the queries that probe it, and Spark merges the results. For duplicate
vectors, a task scans only the few whose ids can win the tie-break.

The number of probes is estimated from the data: a brute-force search of sampled queries against all
vectors shows how many lists must be probed to reach their true neighbours.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
)

from spendtrace.llm.batches import Batches, to_matrix, map_batches, map_column
from spendtrace.llm.dimension_scan import (
    CONFIDENCE,
    TopKCandidates,
    Vectors,
    paired_dot_products,
    find_candidate_pairs,
)
from spendtrace.llm.vector_index import (
    VectorIndex,
    read_blocks,
    sample_vectors,
    filter_valid_vectors,
)
from spendtrace.session import shuffle_partitions
from spendtrace.storage.scratch import materialize

TARGET_RECALL = 0.97
NUM_SAMPLE_QUERIES = 256
QUERY_BATCH_SIZE = 512

SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
ROUTES_TYPE = pa.map_(pa.int64(), pa.list_(pa.int32()))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each query's approximate top k: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    Queries must have `vec_id` and `embedding`; those rejected by `filter_valid_vectors` are
    skipped. The vector with the query's own id is excluded, and ties go to the smaller id. A query
    returns fewer than k rows only if there are fewer than k candidates.
    """
    queries = materialize(filter_valid_vectors(queries, index.dimensions), "queries")
    num_probes = estimate_probes_for_recall(index, queries, k, target_recall)
    broadcast_layout = queries.sparkSession.sparkContext.broadcast(index.layout)
    dimensions = index.dimensions

    def route_queries(embeddings: pa.Array) -> pa.Array:
        routes = (
            broadcast_layout.value.route(q, num_probes, k + 1)
            for q in to_matrix(embeddings, dimensions)
        )
        return pa.array((list(by_shard.items()) for by_shard in routes), ROUTES_TYPE)

    def search(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            query_batch, shard, broadcast_layout.value.rotation, k, confidence
        )

    routes = map_column(col("embedding"), route_queries, "map<long, array<int>>")
    routed = materialize(queries.withColumn("routes", routes), "routes")
    shard_queries = routed.select(
        "vec_id", "embedding", explode("routes").alias("shard", "lists")
    )
    # Shuffle size per unit of work is lowest when a task has as many queries as vectors.
    num_batches = ceil(count("*") / index.layout.shard_size).alias("batches")
    batch_counts = materialize(
        shard_queries.groupBy("shard").agg(num_batches), "demand"
    )

    def group_by_task(df: DataFrame, batch_expr: str) -> GroupedData:
        # The search is CPU-heavy for its input size, so Spark must not coalesce partitions by size.
        batched = df.join(batch_counts.toDF(*batch_counts.columns), "shard").withColumn(
            "batch", expr(batch_expr)
        )
        repartitioned = batched.repartition(
            shuffle_partitions(df.sparkSession), "shard", "batch"
        )
        return repartitioned.groupBy("shard", "batch")

    tasks = group_by_task(shard_queries, "pmod(xxhash64(vec_id), batches)").cogroup(
        group_by_task(index.blocks, "explode(sequence(0L, batches - 1))")
    )
    return _select_top_k(tasks.applyInArrow(search, SEARCH_RESULT_SCHEMA), k)


def find_exact_neighbours(
    index: VectorIndex, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Return the exact top k for a small set of queries, by brute force over all index blocks."""
    broadcast_queries = index.blocks.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Batches) -> Batches:
        top_k = TopKCandidates(len(query_ids), k)
        for batch in batches:
            for _, block in read_blocks(batch):
                scores = broadcast_queries.value @ block.originals.T
                is_candidate = (scores >= top_k.scores[:, -1:]) & (
                    query_ids[:, None] != block.ids
                )
                query_idx, candidate_idx = is_candidate.nonzero()
                top_k.offer(query_idx, block.ids[candidate_idx], scores[is_candidate])
        yield pa.record_batch(top_k.columns(query_ids))

    return _select_top_k(map_batches(index.blocks, search, SEARCH_RESULT_SCHEMA), k)


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = NUM_SAMPLE_QUERIES,
) -> int:
    """Return the fewest lists to probe to reach `recall` on `sample_size` sampled queries."""
    query_ids, sample = sample_vectors(
        queries, queries.count(), sample_size, index.dimensions
    )
    ground_truth = broadcast(find_exact_neighbours(index, query_ids, sample, k))
    neighbour_lists = (
        index.members.join(ground_truth, "vec_id").select("query_id", "list").collect()
    )
    list_ranks = {
        query_id: np.argsort(index.layout.lists_by_nearness(query))
        for query_id, query in zip(query_ids.tolist(), sample, strict=True)
    }
    probe_depths = [
        list_ranks[query_id][list_id] + 1 for query_id, list_id in neighbour_lists
    ]
    return int(np.quantile(probe_depths or [1], recall, method="higher"))


def _search_shard(
    query_batch: pa.Table,
    shard: pa.Table,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return each query's top k candidates from the lists it probes in one shard."""
    query_ids = query_batch["vec_id"].to_numpy()
    top_k = TopKCandidates(len(query_batch), k)
    if not len(query_ids):
        return pa.table(top_k.columns(query_ids))
    queries = Vectors.rotate(
        query_ids, to_matrix(query_batch["embedding"], len(rotation)), rotation
    )
    query_rows_by_list = defaultdict(list)
    for row, list_ids in enumerate(query_batch["lists"].to_numpy()):
        for list_id in list_ids.tolist():
            query_rows_by_list[list_id].append(row)

    # Sort the blocks so that a retried task prunes the same candidates.
    for list_id, block in _prune_duplicate_vectors(
        list(read_blocks(shard.sort_by("ids"))), k + 1
    ):
        for start in range(0, len(query_rows_by_list[list_id]), QUERY_BATCH_SIZE):
            rows = np.array(
                query_rows_by_list[list_id][start : start + QUERY_BATCH_SIZE]
            )
            thresholds = top_k.scores[rows, -1]
            query_idx, candidate_idx = find_candidate_pairs(
                queries.take(rows), thresholds, block, confidence
            )
            not_self = query_ids[rows[query_idx]] != block.ids[candidate_idx]
            query_idx = rows[query_idx[not_self]]
            candidate_idx = candidate_idx[not_self]
            scores = paired_dot_products(
                queries.originals, query_idx, block.originals, candidate_idx
            )
            top_k.offer(query_idx, block.ids[candidate_idx], scores)
    return pa.table(top_k.columns(query_ids))


def _prune_duplicate_vectors(
    blocks: list[tuple[int, Vectors]], max_copies: int
) -> Iterator[tuple[int, Vectors]]:
    """Yield the blocks, keeping the `max_copies` smallest ids of each distinct vector per list."""
    ids_by_vector = defaultdict(list)
    for list_id, block in blocks:
        for vec_id, vector in zip(block.ids.tolist(), block.originals, strict=True):
            ids_by_vector[list_id, vector.tobytes()].append(vec_id)
    pruned_ids = np.array(
        [
            vec_id
            for ids in ids_by_vector.values()
            for vec_id in sorted(ids)[max_copies:]
        ],
        int,
    )
    for list_id, block in blocks:
        if len(rows := np.flatnonzero(~np.isin(block.ids, pruned_ids))):
            yield list_id, block.take(rows)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)
