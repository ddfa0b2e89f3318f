"""Tests for PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import pii, queries, starter_examples
from meterlake.llm.semi_crf import Lattice, SemiCrf
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    create_texts_df,
    with_clashing_columns,
)


def reference_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_terms = (
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(reversed(extract_digits(match)))
        )
        return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(starter_examples.personal_data(spark))


def scan_pii_values(text, model):
    return [
        (span.kind, text[span.start : span.end]) for span in pii.scan([text], model)[0]
    ]


def test_query_reports_all_regex_matches(spark, medium_dir):
    expected = []
    for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        matches = reference_matches(row.text)
        serialized = ",".join(":".join(map(str, match)) for match in matches)
        counts = [sum(match[0] == kind for match in matches) for kind in pii.KINDS]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    actual = to_tuples(queries.personal_data_spans(spark, medium_dir))
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert (
        sum(bool(row[-1]) and not any(row[1:5]) for row in actual) <= len(actual) / 500
    )


TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    " ",
    "-",
    "+",
    "(",
    "\n",
    "😀",
    "1.2.3.4",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111111111111111", "+1 555 0100 77"]),
        max_size=25,
    )
)
def test_regex_matches_are_always_preserved(model, fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in pii.scan([text], model)[0] if span.by_pattern
    ] == reference_matches(text)


def test_held_out_precision_and_recall(spark, model):
    rows = pii.find(
        starter_examples.personal_data(spark, 800, seed=99), model
    ).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    predicted_spans = {
        (n, *span[:3]): span for n, row in enumerate(rows) for span in row.personal_data
    }
    model_spans = {key for key, span in predicted_spans.items() if not span.by_pattern}
    assert len(true_spans & set(predicted_spans)) > 0.96 * len(true_spans)
    assert len(true_spans & model_spans) > max(
        0.96 * len(model_spans), 0.4 * len(true_spans)
    )


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("Ask {} about it.", "email", "jane.roe [at] example [dot] org"),
        ("Reach me: {}, thanks", "email", "jroe at example dot com"),
        ("The shop, {}, opens late.", "phone", "(212) 555-0142"),
        ("Please call {} today", "phone", "2125550142"),
        ("Blocked {} again", "ip", "2001:db8::8a2e"),
        ("Paid with {} 09/27 online", "card", "4111 1111 1111 1111"),
    ],
)
def test_model_detects_pii_missed_by_regexes(model, text, kind, value):
    assert not reference_matches(text.format(value))
    assert scan_pii_values(text.format(value), model) == [(kind, value)]


def test_non_pii_numbers_are_not_flagged(model):
    text = (
        "On 2024-02-29 at 10:45:07 we shipped version 3.12.1 to 1,204,000 users for $19.99.\n"
        "See order 2125550142, pages 114-131, serial 4111111111111112 and the dot com years.\n"
        "Copyright 2015, 2016, 2017, 2018; sent 21:34:59+0100; rows [37.2, 19.66, 1712]\n"
        "  284  47  11   4  15   3.14E+5000\n"
        "we met the team at noon in room B12 with guests from es\n"
        "Licensed under CC BY-NC 4.0."
    )
    assert scan_pii_values(text, model) == []


def test_decode_and_marginals_match_brute_force():
    rng = np.random.default_rng(5)
    spans = [
        (start, stop)
        for start in range(5)
        for stop in range(start + 1, min(start + 4, 6))
    ]
    starts, stops = np.array(spans).T
    features = np.arange(len(spans))[:, None]

    def iter_segmentations(start):
        yield []
        for span in np.flatnonzero(starts >= start):
            yield from (
                [(span, y), *rest]
                for y in (0, 1)
                for rest in iter_segmentations(stops[span])
            )

    paths = list(iter_segmentations(0))
    for _ in range(10):
        model = SemiCrf(rng.normal(size=(len(spans), 2)), rng.normal(size=(2, 2)))
        span_counts = np.zeros((len(paths), len(spans), 2))
        transition_counts = np.zeros((len(paths), 2, 2))
        for path_index, path in enumerate(paths):
            for segment in path:
                span_counts[path_index][segment] = 1
            for (prev_span, prev_label), (next_span, next_label) in pairwise(path):
                transition_counts[path_index, prev_label, next_label] += (
                    stops[prev_span] == starts[next_span]
                )
        scores = (span_counts * model.weights).sum((1, 2)) + (
            transition_counts * model.transitions
        ).sum((1, 2))
        assert model.decode(starts, stops, model.weights) == paths[scores.argmax()]
        marginals = model.marginals(
            Lattice(starts * 0, starts, stops - starts, features, starts)
        )
        for actual, counts in zip(marginals, (span_counts, transition_counts)):
            assert np.allclose(
                actual, np.average(counts, axis=0, weights=np.exp(scores))
            )


def test_handles_edge_case_rows(spark, model):
    repetitive_rows = [
        (20, "7" * 200_000),
        (21, "a" * 200_000 + "@"),
        (22, "1 " * 20_000),
    ]
    pii_row = (23, f"😀 {LONG_TEXT} mail jo@example.org or +1 212 555 0142.")
    docs = with_clashing_columns(
        create_texts_df(spark, [*EDGE_CASE_TEXTS, *repetitive_rows, pii_row])
    )
    redacted_df = pii.redact(docs, model)
    redacted_row = (23, f"😀 {LONG_TEXT} mail [EMAIL] or [PHONE].")
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*EDGE_CASE_TEXTS, *repetitive_rows, redacted_row],
    )
    assert redacted_df.columns == docs.columns and has_clashing_columns(
        pii.find(docs, model)
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    untrained_model = pii.fit(starter_examples.personal_data(spark, rows=0))
    assert scan_pii_values("jo@example.org, (212) 555-0142", untrained_model) == [
        ("email", "jo@example.org")
    ]
    assert pii.find(create_texts_df(spark, []), model).isEmpty()
