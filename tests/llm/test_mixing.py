"""Tests budget allocation against exact fractions, and sampling against a sequential scan of each leaf."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterlake.llm import queries
from meterlake.llm.mixing import MixtureLevel, allocate_leaf_budgets, build_mixture
from meterlake.llm.tokens import word_count
from meterlake.sources.tables import create_local_df
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    has_clashing_columns,
    with_clashing_columns,
)

SCHEMA = "doc_id long, domain string, lang string, source string, size long"
WEIGHTS = [{"a": 5, "b": 1, "c": 2}, {"a": 3, "b": 1, "c": 0}, {"a": 1, "b": 2, "c": 7}]
LEVELS = [
    MixtureLevel(name, weights)
    for name, weights in zip(("domain", "lang", "source"), WEIGHTS)
]


def reference_budgets(capacities, budget, node=()):
    """Allocate the budget by weight, capping each child at its capacity and redistributing the excess."""
    if len(node) == len(WEIGHTS):
        return {node: budget}
    weights, child_capacities, shares = WEIGHTS[len(node)], Counter(), {}
    for path, capacity in capacities.items():
        if path[: len(node)] == node and all(
            level[name] for level, name in zip(WEIGHTS, path)
        ):
            child_capacities[path[len(node)]] += capacity
    while child_capacities:
        unit = Fraction(
            budget - sum(shares.values()),
            sum(weights[name] for name in child_capacities),
        )
        capped = [
            name
            for name in child_capacities
            if child_capacities[name] <= unit * weights[name]
        ]
        shares |= {
            name: min(child_capacities.pop(name), unit * weights[name])
            for name in capped or list(child_capacities)
        }
    subtrees = (
        reference_budgets(capacities, share, (*node, name))
        for name, share in shares.items()
    )
    return {path: share for subtree in subtrees for path, share in subtree.items()}


def collect_budgets(spark, available, budget, levels=LEVELS, max_epochs=1):
    available_df = create_local_df(
        spark, available.items(), "path array<string>, available long"
    )
    rows = allocate_leaf_budgets(available_df, levels, budget, max_epochs).collect()
    return {tuple(row.path): row.budget for row in rows}


@pytest.mark.parametrize("share", [0.05, 0.6, 5])
def test_budgets_follow_weights_and_sum_exactly(spark, share):
    rng = random.Random(7)
    paths = {tuple(rng.choices("abc", k=3)) for _ in range(40)}
    available = {
        path: rng.randint(1, 10 ** rng.randint(11, 14)) for path in sorted(paths)
    }
    budget = int(share * sum(available.values()))
    expected = reference_budgets(
        {path: 2 * size for path, size in available.items()}, budget
    )
    actual = collect_budgets(spark, available, budget, max_epochs=2)
    assert sum(actual.values()) == sum(expected.values())
    assert all(
        abs(actual[path] - expected.get(path, 0)) < len(LEVELS) for path in available
    )


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    levels = [MixtureLevel("domain"), MixtureLevel("source")]
    short = ("a", "short")
    sibling = ("a", "sibling")
    cousin = ("b", "cousin")
    assert collect_budgets(
        spark, {short: 5, sibling: 99, cousin: 99}, 100, levels
    ) == dict(zip((short, sibling, cousin), (5, 45, 50)))
    assert (
        collect_budgets(spark, {short: 5, sibling: 30, cousin: 99}, 100, levels)[cousin]
        == 65
    )


def test_path_weight_overrides_name_weight(spark):
    levels = [MixtureLevel("domain"), MixtureLevel("lang", {"de": 3, "b/de": 1})]
    actual = collect_budgets(
        spark, {(d, lang): 99 for d in "ab" for lang in ("de", None)}, 80, levels
    )
    assert actual == {
        ("a", "de"): 30,
        ("a", None): 10,
        ("b", "de"): 20,
        ("b", None): 20,
    }


def test_each_leaf_is_sampled_in_epoch_and_draw_order(spark):
    rng = random.Random(3)
    rows = [(n, *rng.choices("aaaab", k=3), rng.randint(1, 90)) for n in range(1500)]
    docs = create_local_df(spark, rows, SCHEMA)
    available = Counter()
    for _, *path, size in rows:
        available[tuple(path)] += size
    remaining = collect_budgets(spark, available, 90_000, max_epochs=3)

    expected = []
    all_rows = build_mixture(docs, LEVELS, col("size"), 10**9, max_epochs=3).collect()
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.draw)):
        if tokens_taken := min(row.size, remaining[row[1:4]]):
            expected.append((row.doc_id, row.epoch, tokens_taken))
            remaining[row[1:4]] -= tokens_taken
    assert len({row.draw for row in all_rows}) == 3 * len(rows) and not any(
        remaining.values()
    )

    def collect_sample(seed):
        mixture_df = build_mixture(
            docs.repartition(5), LEVELS, col("size"), 90_000, max_epochs=3, seed=seed
        )
        return sorted(to_tuples(mixture_df.select("doc_id", "epoch", "tokens_taken")))

    assert collect_sample(seed=0) == sorted(expected) != collect_sample(seed=1)


def test_training_mixture_matches_budget_and_weights(spark, medium_dir):
    total_words_df = spark.read.parquet(f"{medium_dir}/documents.parquet").agg(
        F.sum(word_count("text"))
    )
    budget = int(queries.BUDGET_SHARE * total_words_df.first()[0])
    tokens_by_source = (
        queries.source_mixture(spark, medium_dir).groupBy("source").sum("tokens_taken")
    )
    tokens_by_source = dict(tokens_by_source.collect())
    assert sum(tokens_by_source.values()) == budget
    for domain, sources in queries.DOMAIN_SOURCES.items():
        assert (
            abs(
                sum(map(tokens_by_source.get, sources))
                - budget * queries.DOMAIN_WEIGHTS[domain]
            )
            <= 1
        )


def test_handles_edge_case_rows(spark):
    docs = create_documents_df(
        spark, [(*row, None, None if row[0] == 5 else "s") for row in EDGE_CASE_TEXTS]
    )
    docs = with_clashing_columns(docs).withColumn("epoch", lit("old"))
    mixture_df = build_mixture(
        docs,
        [MixtureLevel("lang"), MixtureLevel("source")],
        word_count("text"),
        max_epochs=1,
    )
    expected = [
        (doc_id, 0) for doc_id, text in EDGE_CASE_TEXTS if text and text.strip()
    ]
    assert_rows_equal(
        mixture_df.filter("tokens_taken = n_tokens").select("doc_id", "epoch"), expected
    )
    assert has_clashing_columns(mixture_df)


def test_duplicate_rows_split_remaining_budget(spark):
    docs = create_local_df(spark, [(1, "a", "a", "a", 10)] * 3, SCHEMA)
    assert_rows_equal(
        build_mixture(docs, LEVELS, col("size"), 12).select("tokens_taken"), [(4,)] * 3
    )


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert build_mixture(
        create_local_df(spark, [], SCHEMA), LEVELS, col("size")
    ).isEmpty()
    assert build_mixture(
        create_local_df(spark, [(1, "a", "a", "a", 9)], SCHEMA), LEVELS, lit(9), 0
    ).isEmpty()
