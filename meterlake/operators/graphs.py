"""Graph algorithms over edge tables with the columns ``source`` and ``target`` (bigint)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from meterlake.functions.numbers import sum_columns
from meterlake.operators.matching import union_all
from meterlake.sources.scratch import checkpoint_eagerly, written

# Number of power iterations between materializations.
_STEPS_PER_ROUND = 7


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    With probability ``damping`` the random walk follows an edge, chosen by ``weight``; otherwise,
    and from a dangling node, it teleports to any node. Scores sum to 1, with an L1 error of at
    most ``tolerance``. ``edges`` is read several times, so pass a checkpointed DataFrame.

    Before normalization, each score is 1 plus its incoming contributions, computed by a join and a
    sum. After several iterations, reduced rank extrapolation combines the iterates to minimize the
    residual. This needs only the residuals' inner products and saves most iterations.
    """
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(0))
    )
    nodes = written(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")), "nodes"
    )
    transitions = edges.join(nodes, col("source") == col("node")).select(
        "node", "target", (col("weight") / col("outflow") * damping).alias("chance")
    )
    transitions = written(transitions, "moves")

    step_columns = [f"step_{i}" for i in range(_STEPS_PER_ROUND + 1)]
    residuals = [
        f"({curr} - {prev})" for prev, curr in itertools.pairwise(step_columns)
    ]
    products_sql = ", ".join(
        f"sum({left} * {right})" for left in residuals for right in residuals
    )
    agg_exprs = (
        f"sum({step_columns[-1]})",
        f"sum(abs({residuals[-1]}))",
        f"array({products_sql})",
    )
    scores = nodes.select("node", lit(1 / (1 - damping)))
    residual_bound = math.inf
    while True:
        iterates = written(
            _run_power_iterations(
                scores.toDF("node", step_columns[0]), transitions, step_columns
            ),
            "scores",
        )
        total, residual_norm, inner_products = iterates.selectExpr(*agg_exprs).first()
        if (
            total is None
            or 2 * residual_norm * damping / (1 - damping) <= tolerance * total
        ):
            return iterates.select(
                "node", (col(step_columns[-1]) / lit(total)).alias("score")
            )
        # Power iteration has a guaranteed convergence rate. Extrapolate only while meeting it.
        next_score = (
            _extrapolate_scores(step_columns[1:], inner_products)
            if residual_norm <= residual_bound
            else col(step_columns[-1])
        )
        scores = iterates.select("node", next_score)
        residual_bound = min(residual_bound, residual_norm) * damping**_STEPS_PER_ROUND


def _run_power_iterations(
    initial_scores: DataFrame, transitions: DataFrame, step_columns: Sequence[str]
) -> DataFrame:
    """Return one score column per iteration. Each iteration advances all columns so far by one."""
    iterates = initial_scores
    for iteration in range(1, len(step_columns)):
        column_pairs = list(itertools.pairwise(step_columns[: iteration + 1]))
        contributions = transitions.join(iterates, "node").selectExpr(
            "target AS node",
            *(f"{prev} * chance AS {curr}" for prev, curr in column_pairs),
        )
        score_exprs = (
            expr(f"1 + coalesce(sum({curr}), 0) AS {curr}") for _, curr in column_pairs
        )
        by_node = union_all([initial_scores, contributions]).groupBy("node")
        iterates = by_node.agg(
            F.sum(step_columns[0]).alias(step_columns[0]), *score_exprs
        )
    return iterates


def _extrapolate_scores(
    step_columns: Sequence[str], inner_products: Sequence[float]
) -> Column:
    """Return the weighted mean of ``step_columns`` that minimizes the combined residual's norm."""
    gram_matrix = np.reshape(inner_products, (len(step_columns), -1))
    weights = np.linalg.solve(
        gram_matrix + 1e-14 * np.diag(gram_matrix.diagonal()),
        np.ones(len(step_columns)),
    )
    last_score, weights = col(step_columns[-1]), (weights / weights.sum()).tolist()
    return last_score + sum_columns(
        (col(name) - last_score) * weight for name, weight in zip(step_columns, weights)
    )


def find_pointer_components(
    pointers: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Label the connected components of functional graphs (out-degree 1), one graph per group.

    ``pointers`` has exactly one row for each node as ``source``; self-loops are allowed. The
    result gives each ``source`` a ``component`` label that identifies its component in the group.

    Following the edges from any node ends in the component's only cycle. Pointer jumping doubles
    the distance covered with each join, so a chain of n nodes takes about log2(n) joins.
    """
    walks = pointers.withColumns({"ahead": col("target"), "smallest": col("source")})
    while True:
        walks = checkpoint_eagerly(
            _jump_pointers(_jump_pointers(walks, group_columns), group_columns)
        )
        labels = walks.select(*group_columns, "source", "component")
        target_labels = labels.withColumnRenamed("source", "target")
        if walks.join(
            target_labels, [*group_columns, "target", "component"], "left_anti"
        ).isEmpty():
            return labels


def _jump_pointers(walks: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Double each walk by appending the walk that starts at its end node, ``ahead``.

    ``smallest`` is the minimum node id on a walk, and ``component`` the minimum on its second half.
    Once that half covers exactly the cycle's nodes, all nodes of a component have the same label.
    """
    second_half = walks.select(
        *group_columns,
        col("source").alias("ahead"),
        col("ahead").alias("further"),
        col("smallest").alias("component"),
    )
    joined = walks.drop("component").join(second_half, [*group_columns, "ahead"])
    return joined.select(
        *group_columns,
        "source",
        "target",
        col("further").alias("ahead"),
        least("smallest", "component").alias("smallest"),
        "component",
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` for each reachable pair of distinct nodes, and the fewest
    hops (``legs``) that achieve it. Edge costs must be positive.

    This is Bellman-Ford from all nodes at once. Each iteration extends only the paths improved by
    the previous one, and each task shuffles only its cheapest candidate per pair. ``edges`` is read
    several times.
    """
    next_edges = edges.select("source", "target", "cost").toDF(
        "target", "further", "added"
    )
    paths = edges.select("source", "target", "cost", lit(1).alias("legs"))
    for hops in itertools.count(1):
        frontier = paths.filter(col("legs") == hops)
        if frontier.isEmpty():
            return paths
        candidates = frontier.join(next_edges, "target").selectExpr(
            "source", "further AS target", "cost + added AS offer"
        )
        min_cost = least(F.min("cost"), F.min("offer"))
        min_hops = when(min_cost == F.min("cost"), F.min("legs")).otherwise(hops + 1)
        by_pair = (
            union_all([paths, candidates])
            .filter("source <> target")
            .groupBy("source", "target")
        )
        paths = written(
            by_pair.agg(min_cost.alias("cost"), min_hops.alias("legs")), "paths"
        )
