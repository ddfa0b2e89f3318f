"""Tests for the graph algorithms against dense-matrix reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from meterlake.operators import graphs
from meterlake.reports import queries
from meterlake.sources.tables import create_local_df
from tests.compare import assert_rows_equal, select, to_tuples


def reference_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    pickups = weights.sum(axis=1)
    dropoffs = weights.sum(axis=0)
    weights[pickups == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(
        zip(nodes, map(int, pickups), map(int, dropoffs), scores.tolist(), strict=True)
    )


def floyd_warshall(edges):
    """Return all-pairs shortest paths, ranked by cost * 1000 + legs so fewer legs break ties."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    dist = np.full((len(nodes), len(nodes)), np.inf)
    for source, target, cost in edges:
        dist[nodes.index(source), nodes.index(target)] = cost * 1000 + 1
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    pairs = np.argwhere(np.isfinite(dist))
    return [
        (nodes[i], nodes[j], *divmod(int(dist[i, j]), 1000)) for i, j in pairs if i != j
    ]


def test_zone_flow_rank(spark, data_dir):
    edges = select(
        data_dir,
        "SELECT pulocationid, dolocationid, count(*) FROM routed_trips GROUP BY ALL",
    )
    assert_rows_equal(
        queries.zone_flow_rank(spark, data_dir), reference_pagerank(edges)
    )


IRREGULAR_EDGES = [
    (1, 2, 5),
    (2, 1, 1),
    (3, 3, 2),
    (4, 3, 1),
    (4, 5, 9),
    (6, 1, 1),
    (-7, 2**40, 1),
]


def test_pagerank_handles_dangling_nodes_self_loops_and_disconnected_components(spark):
    scores = graphs.pagerank(
        create_local_df(spark, IRREGULAR_EDGES, "source long, target long, weight long")
    )
    assert_rows_equal(
        scores,
        [(node, score) for node, _, _, score in reference_pagerank(IRREGULAR_EDGES)],
    )


def test_pagerank_meets_loose_tolerance_on_slowly_mixing_ring(spark):
    ring = [(node, (node + 1) % 40, 1) for node in range(40)] + [(0, 20, 3)]
    edges_df = create_local_df(spark, ring, "source long, target long, weight long")
    scores = dict(to_tuples(graphs.pagerank(edges_df, tolerance=0.01)))
    errors = [
        abs(scores[node] - score) for node, _, _, score in reference_pagerank(ring)
    ]
    assert 0 < sum(errors) <= 0.01


def test_zone_fastest_paths(spark, data_dir):
    edges = select(
        data_dir,
        """SELECT pulocationid, dolocationid, list_sort(list(trip_seconds))[(count(*) + 1) // 2]
        FROM routed_trips WHERE trip_seconds > 0 AND pulocationid <> dolocationid
        GROUP BY pulocationid, dolocationid HAVING count(*) >= 3""",
    )
    direct_seconds = {edge[:2]: edge[2] for edge in edges}
    expected = [(*path, direct_seconds.get(path[:2])) for path in floyd_warshall(edges)]
    assert_rows_equal(queries.zone_fastest_paths(spark, data_dir), expected)


def test_shortest_paths_prefers_fewer_legs_at_equal_cost(spark):
    rng = random.Random(3)
    pairs = {tuple(rng.sample(range(25), 2)) for _ in range(70)}
    edges = [(*pair, rng.randint(1, 3)) for pair in sorted(pairs)] + [(2**40, -1, 7)]
    edges_df = create_local_df(spark, edges, "source long, target long, cost long")
    assert_rows_equal(graphs.shortest_paths(edges_df), floyd_warshall(edges))


def test_empty_graph_returns_empty_results(spark):
    edges_df = create_local_df(
        spark, [], "source long, target long, weight long, cost long, month int"
    )
    assert graphs.pagerank(edges_df).isEmpty()
    assert graphs.shortest_paths(edges_df).isEmpty()
    assert graphs.find_pointer_components(edges_df, ["month"]).isEmpty()


def test_components_with_long_chains_and_long_cycles(spark):
    ids = random.Random(5).sample(range(10_000), 500)
    chain = ids[:300]
    cycle = ids[300:437]
    tail = ids[437:499]
    isolated = ids[499:]
    pointers = [
        *zip(chain, chain[1:] + chain[-1:], strict=True),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        *zip(tail, tail[1:] + cycle[9:10], strict=True),
        (isolated[0], isolated[0]),
    ]
    rows = [(1, *pointer) for pointer in pointers] + [
        (2, node, node) for node in chain[:2]
    ]
    pointers_df = create_local_df(spark, rows, "month int, source long, target long")
    members = defaultdict(list)
    for month, node, component in sorted(
        to_tuples(graphs.find_pointer_components(pointers_df, ["month"]))
    ):
        members[month, component].append(node)
    expected = [chain, cycle + tail, isolated, chain[:1], chain[1:2]]
    assert sorted(members.values()) == sorted(map(sorted, expected))
