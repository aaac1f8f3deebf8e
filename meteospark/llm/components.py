"""Compute the connected components of an arbitrary graph by randomised contraction.

Each iteration merges every node into the lowest-hash node among itself and its neighbours. This shrinks the graph
by a constant factor regardless of topology, so even long chains converge in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, min_by, xxhash64

from meteospark.llm.joins import salted_join
from meteospark.workspace import materialize, materialize_with_metrics

# Stop contracting once at most this many edges remain, and label the rest of the graph in a single task.
TASK_LINKS = 100_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for every node in an edge list with bigint columns ``a`` and ``b``.

    Each component is identified by one of its nodes.
    """
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, num_edges = materialize_with_metrics(distinct_edges, count("*"))
    if num_edges <= TASK_LINKS:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_components, "node BIGINT, component BIGINT"
            )
        )

    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    leader = min_by("neighbour", xxhash64(lit(depth), "neighbour"))
    leaders = materialize(neighbours.groupBy("node").agg(leader.alias("leader")))

    def relabel_endpoint(pairs: DataFrame) -> DataFrame:
        return salted_join(
            pairs.toDF("node", "other"), leaders, "node", "other"
        ).select("other", "leader")

    components = connected_components(
        relabel_endpoint(relabel_endpoint(edges)).toDF("a", "b"), depth + 1
    )
    labelled = salted_join(
        leaders, components.withColumnRenamed("node", "leader"), "leader", "node"
    )
    return materialize(
        labelled.selectExpr("node", "coalesce(component, leader) AS component")
    )


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return nodes, nodes[parent]


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
