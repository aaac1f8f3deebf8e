"""Connected components of a graph whose edges are ordered along an axis, such as time.

Edges are partitioned into blocks of consecutive positions and each block is labelled in one task. The
remaining cross-block edges form a much smaller graph of the same kind, which is solved recursively.
The number of passes is therefore logarithmic in the length of the axis, regardless of path length.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meteospark.workspace import materialize, materialize_with_metrics

POSITIONS_PER_BLOCK = 32


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with its ``component`` (the lowest node ID in that component).

    ``links`` is an edge list with the bigint columns ``a``, ``b`` and ``position``. A node's edges must
    lie at adjacent positions, and the number of edges per position must be bounded.
    """
    blocks_df = links.selectExpr(
        "a", "b", f"floor(position / {POSITIONS_PER_BLOCK}) AS block"
    )
    block_labels_df = materialize(
        blocks_df.groupBy("block").applyInPandas(
            _label_block, "node BIGINT, root BIGINT, block BIGINT"
        )
    )
    # A node belongs to one block, or to two adjacent blocks, in which case it connects its root in each.
    roots_df = block_labels_df.groupBy("node").agg(
        F.min("root").alias("a"),
        F.max("root").alias("b"),
        F.min("block").alias("position"),
    )
    cross_block_edges_df, edge_count = materialize_with_metrics(
        roots_df.where("a != b").drop("node").distinct(), count("*")
    )
    if not edge_count:
        return roots_df.selectExpr("node", "a AS component")
    merged_df = connected_components(cross_block_edges_df).withColumnRenamed(
        "node", "a"
    )
    return roots_df.join(merged_df, "a", "left").selectExpr(
        "node", "coalesce(component, a) AS component"
    )


def _label_block(links: pd.DataFrame) -> pd.DataFrame:
    """Label a block's components using union-find with path compression, with the lowest node as each root."""
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame(
        {"node": nodes, "root": nodes[root], "block": links["block"].iloc[0]}
    )
