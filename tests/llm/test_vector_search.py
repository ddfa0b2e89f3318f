"""Tests top-k vector search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from meterlake.llm.vector_search import select_top_k_rows, build_index, top_k
from meterlake.sources.tables import create_local_df
from tests.builders import INF, NAN
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_clashing_columns


def create_vectors_df(spark, rows, element_type="double"):
    return create_local_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def reference_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = [
            (vec_id, sum(a * b for a, b in zip(query, vector)))
            for vec_id, vector in rows
        ]
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )
        yield from (
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(ranked[:k])
        )


@pytest.mark.parametrize(("element", "bits"), [("long", 1), ("long", 5), ("double", 3)])
def test_blockwise_search_is_exact_with_coarse_quantization_and_ties(
    spark, element, bits
):
    vectors = np.random.default_rng(bits).normal(size=(400, 6)) * [1, 2, 3, 1, 0, 50]
    vectors[100:240], vectors[5], vectors[7] = vectors[0], 0, 1000
    rows = list(
        enumerate((vectors.astype(int) if element == "long" else vectors).tolist())
    )
    index = build_index(create_vectors_df(spark, rows, element), bits)
    result = top_k(
        index,
        create_vectors_df(spark, rows[:40], element),
        9,
        True,
        block_values=(600, 100),
    )
    assert_rows_equal(result, reference_top_k(rows, rows[:40], 9))


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(i, [2**30, i]) for i in range(30)]
    vectors_df = create_vectors_df(spark, rows, "long")
    assert_rows_equal(
        top_k(build_index(vectors_df), vectors_df, 3, True),
        reference_top_k(rows, rows, 3),
    )


def test_score_bounds_prune_most_vector_reads():
    class ReadCountingArray(np.ndarray):
        reads = 0

        def __getitem__(self, indices):
            ReadCountingArray.reads += len(indices)
            return np.asarray(self)[indices]

    vectors = np.random.default_rng(0).normal(size=(5000, 16))
    scores = vectors @ vectors[0]
    top_indices, _ = select_top_k_rows(
        vectors[0], vectors.view(ReadCountingArray), scores - 1, scores + 1, 10
    )
    assert (
        top_indices.tolist() == np.argsort(-scores)[:10].tolist()
        and ReadCountingArray.reads < 60
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, 1.0, 5.0])]
    invalid_rows = [(5, None), (6, [1.0, None]), (7, [NAN, 1.0]), (8, [INF, 1.0])]
    vectors_df = with_clashing_columns(
        create_vectors_df(spark, valid_rows * 2 + invalid_rows)
    )
    assert_rows_equal(
        top_k(build_index(vectors_df), vectors_df, 20, True),
        reference_top_k(valid_rows, valid_rows, 20),
    )


def test_null_ids_sort_last_and_duplicate_query_ids_are_ranked_separately(spark):
    index = build_index(
        create_vectors_df(spark, [(None, [1.0]), (7, [1.0]), (8, [-1.0])])
    )
    result = top_k(index, create_vectors_df(spark, [(1, [2.0]), (1, [-3.0])]), 2)
    assert_rows_equal(
        result, [(1, 1, 7, 2.0), (1, 2, None, 2.0), (1, 1, 8, 3.0), (1, 2, 7, -3.0)]
    )


def test_handles_empty_input(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    assert top_k(build_index(empty_df), single_row_df, 5).isEmpty()
    assert top_k(build_index(single_row_df), empty_df, 5).isEmpty()
    assert top_k(
        build_index(single_row_df), single_row_df, 5, skip_own_id=True
    ).isEmpty()
