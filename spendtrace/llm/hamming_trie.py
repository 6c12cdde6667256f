"""Hamming distance self-join of 64-bit values, using a pairwise traversal of their binary trie.

The traversal starts at (root, root) and expands each node pair into its child pairs. It tracks the
Hamming distance between the two prefixes and prunes a pair, with all its descendants, once that
exceeds the threshold. Pairs that reach two leaves are matches, and there are no false negatives.

Spark traverses the top of the trie with joins, `STRIDE` levels at a time. Once both subtrees of a
pair are small, a single task completes the traversal. Dense branches go through more join rounds,
so no task holds more than two small subtrees, regardless of data skew.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    collect_list,
    count,
    explode,
    expr,
    shiftrightunsigned,
    struct,
)

from spendtrace.functions.frames import union_all
from spendtrace.llm.batches import Batches, map_batches
from spendtrace.session import shuffle_partitions, create_literal_df
from spendtrace.storage.scratch import materialize

STRIDE = 4
SUBTREE_SIZE = 1 << 16
PAIRS_AT_ONCE = 1 << 16


class Trie:
    """A binary trie over sorted distinct values. Each node is the index range of its subtree."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values.view(np.uint64))
        self._ones_before = {}

    def children(
        self, start: np.ndarray, stop: np.ndarray, bit: int
    ) -> tuple[tuple, tuple]:
        """Return the index ranges of the 0-child and 1-child for nodes that branch on `bit`."""
        if bit not in self._ones_before:
            is_set = (self.values >> np.uint64(bit) & np.uint64(1)).astype(np.int32)
            self._ones_before[bit] = np.insert(is_set.cumsum(dtype=np.int32), 0, 0)
        prefix_sums = self._ones_before[bit]
        split = stop - (prefix_sums[stop] - prefix_sums[start])
        return (start, split), (split, stop)


def find_spanning_edges(
    values: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of a column of distinct values.

    Two values match if their Hamming distance is at most `max_distance`. Each task reduces its
    matches to a spanning forest, so a dense cluster's edge count is linear rather than quadratic.
    """
    members = values.toDF("value")
    frontier = create_literal_df(values.sparkSession, [(0, 0)], "left long, right long")
    edges = []
    for depth in range(STRIDE, 65, STRIDE):
        assignments = members.select(
            "value", shiftrightunsigned("value", 64 - depth).alias("node")
        )
        is_small = (count("*") <= subtree_size).alias("small")
        nodes = materialize(assignments.groupBy("node").agg(is_small), "nodes")
        pairs = materialize(
            _expand_child_pairs(frontier, nodes, max_distance), "node-pairs"
        )
        paired_nodes = pairs.select(explode(array("left", "right")).alias("node"))
        visited_nodes = materialize(
            nodes.join(paired_nodes, "node", "left_semi"), "visited"
        )
        members = materialize(assignments.join(visited_nodes, "node"), "members")
        edges.append(
            _traverse_subtree_pairs(
                pairs.filter("small"), members.filter("small"), max_distance
            )
        )
        frontier = pairs.filter("NOT small").select("left", "right")
        if frontier.isEmpty():
            break
    return union_all(edges)


def find_close_pairs(
    left: Trie, right: Trie, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching values in chunks. Pass the same trie twice for a self-join."""
    roots = np.array([[0], [len(left.values)], [0], [len(right.values)], [0]], np.int32)
    stack = [(63, roots)]
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        # When both nodes hold a single value, compare all bits at once instead of descending.
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        distance = np.bitwise_count(left.values[a] ^ right.values[b])
        is_match = (distance > 0) & (distance <= max_distance)
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        a_start, a_stop, b_start, b_stop, prefix_distance = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        a_children = left.children(a_start, a_stop, bit)
        b_children = right.children(b_start, b_stop, bit)
        child_pairs = []
        for a_bit, b_bit in product((0, 1), repeat=2):
            child = np.stack(
                [
                    *a_children[a_bit],
                    *b_children[b_bit],
                    prefix_distance + (a_bit != b_bit),
                ]
            )
            is_candidate = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= max_distance)
            )
            if left is right:
                is_candidate &= child[0] <= child[2]
            child_pairs.append(child.compress(is_candidate, axis=1))
        child_pairs = np.concatenate(child_pairs, axis=1)
        for start in range(0, child_pairs.shape[1], PAIRS_AT_ONCE):
            stack.append((bit - 1, child_pairs[:, start : start + PAIRS_AT_ONCE]))


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the node pairs one stride deeper within `max_distance`, without symmetric duplicates."""
    children = nodes.select(shiftrightunsigned("node", STRIDE), struct("node", "small"))
    left_children = children.toDF("left", "a")
    right_children = children.toDF("right", "b")
    child_pairs = pairs.join(left_children, "left").join(right_children, "right")
    within_distance = bit_count(expr("a.node ^ b.node")) <= max_distance
    return child_pairs.filter(
        within_distance & expr("left != right OR a.node <= b.node")
    ).selectExpr("a.node AS left", "b.node AS right", "a.small AND b.small AS small")


def _traverse_subtree_pairs(
    pairs: DataFrame, members: DataFrame, max_distance: int
) -> DataFrame:
    """Traverse each pair of small subtrees to its leaves and return the spanning edges."""

    def traverse(batches: Batches) -> Batches:
        for batch in batches:
            for is_self_pair, a, b in zip(*batch.columns, strict=True):
                left = Trie(a.values.to_numpy())
                yield _build_spanning_forest(
                    left,
                    left if is_self_pair.as_py() else Trie(b.values.to_numpy()),
                    max_distance,
                )

    subtrees = members.groupBy("node").agg(collect_list("value"))
    # Traversal is CPU-heavy for its input size, so repartition explicitly to prevent AQE coalescing.
    subtree_pairs = (
        pairs.join(subtrees.toDF("left", "a"), "left")
        .repartition(shuffle_partitions(pairs.sparkSession), "right")
        .join(subtrees.toDF("right", "b"), "right")
    )
    return map_batches(
        subtree_pairs.selectExpr("left = right", "a", "b"), traverse, "a long, b long"
    )


def _build_spanning_forest(
    left: Trie, right: Trie, max_distance: int
) -> pa.RecordBatch:
    """Run union-find on two tries' matches and return an edge from each non-root value to its root."""
    values = np.concatenate([left.values, right.values]).view(np.int64)
    root = np.arange(len(values))
    for a, b in find_close_pairs(left, right, max_distance):
        b = b if left is right else b + len(left.values)
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    is_non_root = root != np.arange(len(values))
    return pa.record_batch({"a": values[is_non_root], "b": values[root[is_non_root]]})
