"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import queries, secret_scan, starter_examples
from meterlake.llm.automata import infer
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    create_texts_df,
    with_clashing_columns,
)


def reference_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    matches = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        matches += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(matches, key=lambda match: match[1])


def random_token(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit(starter_examples.generate_credentials(spark))


def scan_secrets(text, model):
    return [
        (span.kind, text[span.start : span.end])
        for span in secret_scan.scan(text, model)
    ]


def test_state_merging_recovers_source_automaton():
    rng = random.Random(0)
    automaton = infer(
        "k" + "ab" * int(-math.log2(rng.random())) + "z" for _ in range(2000)
    )
    assert len(automaton.moves) == 4
    assert automaton.log_likelihood("k" + "ab" * 30 + "z") == pytest.approx(-31, abs=2)
    assert (
        automaton.log_likelihood("kbaz")
        == -math.inf
        < automaton.log_likelihood("kbaz", True)
    )


def test_query_reports_regex_matches_without_false_positives(spark, medium_dir):
    expected = []
    for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        matches = reference_matches(row.text)
        serialized = ",".join(":".join(map(str, match)) for match in matches)
        counts = [
            sum(match[0] == kind for match in matches) for kind in secret_scan.KINDS
        ]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows_equal(queries.secret_spans(spark, medium_dir), expected)


TEXT_FRAGMENTS = [
    "Token",
    "API_KEY",
    "ſecret",
    "passwd",
    "=",
    ":",
    " ",
    '"',
    "abc",
    ".",
    "😀",
    "\n",
    "AKIA",
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "0123456789ab", "Z2345678"]), max_size=25
    )
)
def test_regex_matches_are_always_preserved(model, fragments):
    spans = secret_scan.scan("".join(fragments), model)
    assert [span[:3] for span in spans if span.by_pattern] == reference_matches(
        "".join(fragments)
    )


def test_held_out_classification_accuracy(spark, model):
    rows = starter_examples.generate_credentials(spark, 100, seed=99).collect()
    predictions = [
        (row.kind, (model.judge(row.value) or [secret_scan.ORDINARY])[0])
        for row in rows
    ]
    assert sum(label == predicted for label, predicted in predictions) > 0.99 * len(
        rows
    )


@pytest.mark.parametrize(
    "text", ["Use {}.", "GH={}", "https://host/v1/{}/repos", '["{}"]']
)
def test_model_detects_format_missed_by_regexes(model, text):
    secret = "ghp_" + random_token(1, 36)
    assert scan_secrets(text.format(secret), model) == [("access", secret)]


@pytest.mark.parametrize("size", [20, 35, 99, 400])
def test_key_of_unseen_length_is_matched_in_full(model, size):
    # The key is synthetic.
    secret = "sk_live_" + random_token(3, size)
    assert scan_secrets(f"Use {secret}.", model) == [("access", secret)]


def test_unseen_length_lowers_likelihood_without_rejecting_key(model):
    # The key is synthetic.
    secret = random_token(4, 128, "0123456789ABCDEF")
    assert scan_secrets(secret, model) == [("hex", secret)]
    best_format = max(model.formats, key=lambda fmt: fmt.log_likelihood(secret))
    assert best_format.log_likelihood(secret) < best_format.automaton.log_likelihood(
        secret
    )


def test_learns_format_from_long_examples_without_truncation(spark, model):
    # The keys are synthetic. Only their last character is an equals sign.
    docs = create_texts_df(
        spark, [(n, f"api_key = 'acme-{random_token(n, 400)}='") for n in range(200)]
    )
    examples = starter_examples.generate_credentials(spark).union(
        secret_scan.extract_examples(docs)
    )
    unseen_key = f"acme-{random_token('unseen', 400)}="
    assert scan_secrets(unseen_key, model) == []
    assert scan_secrets(unseen_key, secret_scan.fit(examples)) == [
        ("assign", unseen_key)
    ]


def test_long_words_identifiers_and_paths_are_not_flagged(model):
    text = (
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean /usr/share/doc/index "
        "123e4567-e89b-12d3-a456-426614174000 sk_live_yourkeyhere see_the_user_guide_for_details"
    )
    assert scan_secrets(text, model) == []


def test_learns_format_from_corpus_assignments(spark, model):
    docs = create_texts_df(
        spark, [(n, f"api_key = 'acme-{random_token(n, 20)}'") for n in range(200)]
    )
    examples = starter_examples.generate_credentials(spark).union(
        secret_scan.extract_examples(docs)
    )
    unseen_key = f"acme-{random_token('unseen', 20)}"
    assert scan_secrets(unseen_key, model) == []
    assert scan_secrets(unseen_key, secret_scan.fit(examples)) == [
        ("assign", unseen_key)
    ]


def test_handles_edge_case_rows(spark, model):
    secret_row = (
        20,
        f"😀 {LONG_TEXT} token={random_token(2, 40, '0123456789abcdef')} end",
    )
    docs = with_clashing_columns(create_texts_df(spark, [*EDGE_CASE_TEXTS, secret_row]))
    redacted_df = secret_scan.redact(
        docs, secret_scan.fit(secret_scan.extract_examples(docs))
    )
    redacted_row = (20, f"😀 {LONG_TEXT} [ASSIGN] end")
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), [*EDGE_CASE_TEXTS, redacted_row]
    )
    assert redacted_df.columns == docs.columns and has_clashing_columns(
        secret_scan.find(docs, model)
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    untrained_model = secret_scan.fit(
        secret_scan.extract_examples(create_texts_df(spark, []))
    )
    text = f"passwd: abcdef ghp_{random_token(1, 36)}"
    assert scan_secrets(text, untrained_model) == [("assign", "passwd: abcdef")]
    assert secret_scan.find(create_texts_df(spark, []), model).isEmpty()
