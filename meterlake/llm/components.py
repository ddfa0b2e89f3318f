"""Connected components for graphs of any size, using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from meterlake.sources.scratch import written

# Search radius for a node's representative. With one hop, an iteration would only halve even a
# star graph.
_MAX_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of ``edges`` (``a``, ``b``).

    Self-loops are ignored, and each component is identified by one of its nodes. Every iteration
    merges each node into the nearby node with the lowest hash, using a new seed. This shrinks even
    a path graph to a quarter of its size, so there are logarithmically many iterations, each
    smaller than the last. High-degree nodes do not cause task skew: their minimum is aggregated
    before the shuffle, and adaptive query execution splits their side of the joins.
    """
    mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = _find_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    components = edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "leader", components)
    return components.select("node", col("leader").alias("component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return written(normalized.filter(col("a") != col("b")).distinct(), "links")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within ``_MAX_HOPS``, including itself."""
    min_hash_node = min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    mapping = written(
        adjacency.toDF("node", "leader").groupBy("node").agg(min_hash_node), "leaders"
    )
    for _ in range(_MAX_HOPS - 1):
        candidates = adjacency.join(mapping.toDF("neighbour", "leader"), "neighbour")
        mapping = written(candidates.groupBy("node").agg(min_hash_node), "leaders")
    return mapping


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if ``mapping`` has one."""
    lookup = mapping.select(col("node").alias(node_col), col("leader").alias("renamed"))
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(node_col, coalesce("renamed", node_col)).drop("renamed")
