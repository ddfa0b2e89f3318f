"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from meterlake.llm import decontamination
from meterlake.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_overlaps,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlaps(docs, items, ngram_size=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def run_find_overlaps(spark, docs, items, rule=ContaminationRule()):
    return find_overlaps(
        create_texts_df(spark, docs), create_texts_df(spark, items, "item_id"), rule
    )


@pytest.mark.parametrize("gram_words", [1, 4, 8, 20])
def test_finds_all_overlaps_with_hash_ties_and_short_items(spark, gram_words):
    rng = random.Random(gram_words)

    def make_text(num_words):
        return " ".join(rng.choices(["a", "B", "b,", "é"], k=num_words))

    items = [(i, make_text(rng.randint(4, 30))) for i in range(25)] + [(25, "a " * 14)]
    docs = [
        (
            i,
            f"{make_text(20)} {rng.choice(items)[1][rng.randint(0, 9) :]} {make_text(5)}",
        )
        for i in range(150)
    ] + [(150, "a " * 200)]
    result = run_find_overlaps(
        spark, docs, items, ContaminationRule(gram_words=gram_words)
    )
    assert_rows_equal(result.select(*RESULT_COLUMNS), reference_overlaps(docs, items))


def test_extends_hits_to_full_spans_and_flags_five_percent_overlap(spark):
    item_words = [f"w{i}" for i in range(40)]
    docs = [
        (1, " ".join(["x", *item_words[3:30], "y", *item_words[:13]])),
        (2, " ".join(item_words[:12])),
        (3, " ".join(item_words[:13] + ["x"] * 247)),
        (4, " ".join(item_words[:13] + ["x"] * 248)),
    ]
    result = (
        run_find_overlaps(spark, docs, [(1, " ".join(item_words))])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in result[:2]] == [[(1, 28), (29, 42)], []]
    assert [row.contaminated for row in result] == [True, False, True, False]


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SIEVE_WORDS", (1, 1))
    items = [(i, generate_text(i, 60)) for i in range(20)]
    docs = [(i, generate_text(i, 90)) for i in range(15, 30)]
    assert_rows_equal(
        run_find_overlaps(spark, docs, items).select(*RESULT_COLUMNS),
        reference_overlaps(docs, items),
    )


def test_edge_case_rows(spark):
    items = [
        (1, None),
        (2, "..."),
        (3, "WORD"),
        (4, LONG_TEXT[-400:]),
        (None, generate_text("no id")),
    ]
    items += [(5, generate_text("repeated"))] * 2 + [(5, generate_text("the other"))]
    docs = with_clashing_columns(create_texts_df(spark, EDGE_CASE_TEXTS))
    benchmark = create_texts_df(spark, items, "item_id")
    expected = list(reference_overlaps(EDGE_CASE_TEXTS, items))
    assert_rows_equal(
        find_overlaps(docs, with_clashing_columns(benchmark)).select(*RESULT_COLUMNS),
        expected,
    )

    clean_docs = drop_contaminated(docs, benchmark)
    expected_clean = [
        row for row, result in zip(EDGE_CASE_TEXTS, expected) if not result[-1]
    ]
    assert_rows_equal(clean_docs.select("doc_id", "text"), expected_clean)
    assert clean_docs.columns == docs.columns and has_clashing_columns(clean_docs)


def test_empty_inputs(spark):
    assert run_find_overlaps(spark, [], [(1, "a b")]).isEmpty()
    assert_rows_equal(
        run_find_overlaps(spark, [(1, "a b")], []).select(*RESULT_COLUMNS),
        [(1, 2, 0, [], False)],
    )
