"""Tests SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql.functions import col, lit, xxhash64

from meterlake.llm import queries, simhash
from meterlake.llm.components import connected_components
from meterlake.sources.tables import create_local_df
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from tests.test_physical_plans import explain_plan, count_plan_nodes


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = find_connected_components(
        find_pairs_within_radius({value for _, value in fingerprints}, 2)
    )
    ids = defaultdict(list)
    for doc_id, value in fingerprints:
        ids[groups.get(value, value)] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids[groups.get(value, value)], default=None))
        for doc_id, value in fingerprints
    ]


def test_query_matches_brute_force(spark, medium_dir):
    rows = to_tuples(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_duplicate_groups(rows)
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, medium_dir), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    text = col("text")
    row = (
        create_texts_df(spark, [(1, " Äb\tCD  e ")])
        .select(simhash.fingerprint(text))
        .first()
    )
    assert row == spark.range(1).select(xxhash64(lit("Äb cd e"))).first()


@pytest.mark.parametrize(
    ("radius", "parts", "tile_size"),
    [(2, 1, 16), (2, 7, 4), (3, 16, 1024), (6, None, 8), (0, 2, 8)],
)
def test_tiling_preserves_connected_components(spark, radius, parts, tile_size):
    rng, values = random.Random(radius), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(12):
            values.add(to_signed_int64(value))
            flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
            value ^= sum(1 << bit for bit in flipped_bits)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = to_tuples(
        simhash.build_fingerprint_edges(fingerprints_df, radius, tile_size, parts)
    )
    assert find_connected_components(edges) == find_connected_components(
        find_pairs_within_radius(values, radius)
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    values = [(1 << a | 1 << b,) for a, b in combinations(range(40), 2)]
    edges_df = simhash.build_fingerprint_edges(
        create_local_df(spark, values, "fingerprint long"), 2, parts=1
    )
    assert edges_df.count() == len(values) - 1


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(10**6), 400)
    edges = [
        *pairwise(chain),
        *((-1, -leaf) for leaf in range(2, 300)),
        (5, 5),
        (-2, -1),
    ]
    members = defaultdict(set)
    edges_df = create_local_df(spark, edges, "a long, b long")
    for node, component in to_tuples(connected_components(edges_df)):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(range(-299, 0)), set(chain)]
    assert all(component in nodes for component, nodes in members.items())


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, generate_text("far id")),
        (0, generate_text("the other")),
    ]
    docs = with_clashing_columns(create_texts_df(spark, rows))
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in reference_duplicate_groups(rows)
    ]
    assert_rows_equal(simhash.find_near_duplicate_groups(docs), expected)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    duplicates = {
        (2, ""),
        (3, " \t\n"),
        (None, generate_text("far id")),
        (10, generate_text("the other")),
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), set(rows) - duplicates)
    assert deduplicated_df.columns == docs.columns and has_clashing_columns(
        deduplicated_df
    )


def test_texts_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = explain_plan(
        simhash.drop_near_duplicates(create_texts_df(session, [(1, "a text")]))
    )
    assert count_plan_nodes(plan, "Exchange") == len(
        ["the documents", "the keys to keep"]
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(create_texts_df(spark, [])).isEmpty()
