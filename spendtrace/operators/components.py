"""Connected components by randomised contraction.

In each iteration, every node points to its neighbour with the lowest hash and is merged into that
neighbour or that neighbour's own target, whichever has the lower hash. A star graph contracts in
one iteration and a path graph shrinks to about a third, so n nodes take O(log n) iterations. Fully
contracted components drop out of later iterations.
"""

from pyspark.sql import DataFrame

from spendtrace.functions.columns import exprs
from spendtrace.storage.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with a representative of its `component`.

    Both sides of every join are materialized, so Spark has size statistics and can split the
    skewed partition of a high-degree node.
    """
    edges = _simplify_graph(edge_list.toDF("a", "b"))
    mappings = [_choose_representatives(edges, seed=0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return materialize(labels, "components")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return materialize(canonical_edges.filter("a != b").distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_hash_neighbour = exprs(
        target=f"min(struct(xxhash64({seed}, neighbour), neighbour))"
    )
    pointers = materialize(
        neighbours.groupBy("node").agg(*min_hash_neighbour), "pointers"
    )
    two_hop = pointers.join(
        pointers.toDF("via", "onward"), exprs("target.neighbour = via")
    )
    representatives = two_hop.selectExpr(
        "node", "least(target, onward).neighbour AS component"
    )
    return materialize(representatives, "representatives")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabelled = edges.join(representatives.toDF("a", "new_a"), "a").join(
        representatives.toDF("b", "new_b"), "b"
    )
    return _simplify_graph(relabelled.select("new_a", "new_b").toDF("a", "b"))
