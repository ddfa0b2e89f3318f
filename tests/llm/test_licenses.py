"""Tests for license detection against a brute-force comparison of text spans and templates."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit, size

from meterlake.llm import queries
from meterlake.llm.license_templates import TEMPLATES
from meterlake.llm.licenses import find_licenses, read_templates
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from tests.test_physical_plans import explain_plan


def get_longest_template(name):
    return max((text for spdx, text in TEMPLATES if spdx == name), key=len)


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(2)
    vocabulary = generate_text("vocabulary", 25).split()
    templates = [
        (f"t{n}", " ".join(rng.choices(vocabulary, k=n))) for n in range(2, 40)
    ]

    def mutate_words(words):
        start = rng.randint(0, len(words))
        num_removed = rng.randint(0, 4)
        words[start : start + num_removed] = rng.sample(vocabulary, rng.randint(0, 4))
        return " ".join(words)

    def find_best_match(text):
        bigrams = set(pairwise(text.split()))
        template_bigrams = (
            (name, set(pairwise(template.split()))) for name, template in templates
        )
        neg_dice, name = min(
            (-2 * len(bigrams & b) / (len(bigrams) + len(b)), name)
            for name, b in template_bigrams
        )
        return (name, -neg_dice) if -neg_dice >= threshold else (None, None)

    rows = [
        (doc_id, mutate_words(rng.choice(templates)[1].split()))
        for doc_id in range(400)
    ]
    result = find_licenses(create_texts_df(spark, rows), templates, threshold)
    assert_rows_equal(
        result.select("doc_id", "license", "dice"),
        [(n, *find_best_match(t)) for n, t in rows],
    )


def test_detects_licenses_regardless_of_formatting(spark):
    comment = textwrap.indent(
        textwrap.fill(" ".join(get_longest_template("MIT").split()), 50), " * "
    )
    cases = [
        (
            f"{generate_text(1, 900)}\n\n/* Copyright 2021 Jo Roe\n{comment}\n */\n\n{generate_text(2)}",
            ["MIT"],
        ),
        (
            get_longest_template("BSD-3-Clause").replace(
                "the copyright holder", "Acme"
            ),
            ["BSD-3-Clause"],
        ),
        (get_longest_template("BSD-2-Clause").upper(), ["BSD-2-Clause"]),
        (
            f"{generate_text(3)}. Released under the MIT licence. {generate_text(4)}",
            ["MIT"],
        ),
        (
            f"{generate_text(5)}\n// SPDX-License-Identifier: GPL-2.0\n{generate_text(6)}",
            ["GPL-2.0"],
        ),
        (
            "Licensed under the ISC License\nLicensed under CC BY-SA 4.0",
            ["CC-BY-SA-4.0", "ISC"],
        ),
        ("A fishing license was released under the counter, all rights aside.", []),
    ]
    result = find_licenses(create_texts_df(spark, enumerate(text for text, _ in cases)))
    assert_rows_equal(
        result.select("doc_id", "licenses.license"),
        enumerate(names for _, names in cases),
    )


def header(name, width=72):
    """Format the license as a wrapped comment, with blank lines between its paragraphs."""
    paragraphs = re.split(
        r" (?=\d\. |This software is)", " ".join(get_longest_template(name).split())
    )
    wrapped = "\n\n".join(textwrap.fill(paragraph, width) for paragraph in paragraphs)
    return textwrap.indent(wrapped, " * ", lambda line: True)


def test_detects_multi_paragraph_license_in_long_text(spark):
    cases = [["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause", "BSD-2-Clause"]]
    assert header("BSD-2-Clause").count("\n * \n") == 3
    texts = [
        "\n\n".join(
            [generate_text(1, 900), *map(header, names[::-1]), generate_text(2)]
        )
        for names in cases
    ]
    result = find_licenses(create_texts_df(spark, enumerate(texts)))
    expected = [
        (doc_id, names, [1.0] * len(names)) for doc_id, names in enumerate(cases)
    ]
    assert_rows_equal(
        result.select("doc_id", "licenses.license", "licenses.dice"), expected
    )


def test_license_fragment_does_not_match_another_license(spark):
    names = ["ISC", "GPL-3.0", "LGPL-3.0", "BSD-3-Clause"]
    cases = list(
        enumerate((name, width) for name in names for width in range(30, 75, 4))
    )
    rows = [
        (doc_id, f"{generate_text(1)}\n{header(*case)}\n{generate_text(2)}")
        for doc_id, case in cases
    ]
    result = find_licenses(create_texts_df(spark, rows)).select(
        "doc_id", "licenses.license"
    )
    assert_rows_equal(result, [(doc_id, [name]) for doc_id, (name, _) in cases])


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_finds_best_matching_line_span(spark, threshold):
    rng = random.Random(3)
    terms = [generate_text(f"term {n}", 1 + n % 4) for n in range(8)]
    line_pool = [*terms, *(generate_text(n, 1 + n % 3) for n in range(8))]
    template_bigrams = set(pairwise(" ".join(terms).split()))

    def make_mutated_lines():
        lines = list(terms)
        start = rng.randint(0, len(terms))
        inserted_lines = rng.sample(line_pool, rng.randint(0, 3)) * rng.randint(1, 9)
        lines[start : start + rng.randint(0, 3)] = inserted_lines
        return [generate_text("above"), *lines, generate_text("below")]

    def find_best_dice(lines):
        spans = combinations(range(len(lines) + 1), 2)
        span_bigrams = (set(pairwise(" ".join(lines[a:b]).split())) for a, b in spans)
        dice = max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )
        return dice if dice >= threshold else None

    doc_lines = [make_mutated_lines() for _ in range(150)]
    docs = create_texts_df(spark, enumerate(map("\n".join, doc_lines)))
    result = find_licenses(docs, [("terms", " ".join(terms))], threshold)
    assert_rows_equal(
        result.select("doc_id", "dice"), enumerate(map(find_best_dice, doc_lines))
    )


def test_query_finds_all_license_notices_without_python_udf_or_shuffle(
    spark, medium_dir
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    expected = [
        (row.doc_id,) for row in docs if re.search("(?i)licen|reserved", row.text)
    ]
    result = queries.document_licenses(spark, medium_dir)
    assert_rows_equal(result.filter("license IS NOT NULL").select("doc_id"), expected)
    assert expected and not re.search("Python|Arrow|Exchange", explain_plan(result))


def test_edge_case_rows(spark):
    notice = (20, f"{LONG_TEXT}\nAll rights reserved.")
    docs = with_clashing_columns(
        create_texts_df(spark, [*EDGE_CASE_TEXTS, notice, notice])
    )
    result = find_licenses(docs.withColumn("license", lit(7)))
    expected = [(doc_id, None, 0) for doc_id, _ in EDGE_CASE_TEXTS]
    expected += [(20, "LicenseRef-All-Rights-Reserved", 1)] * 2
    assert_rows_equal(result.select("doc_id", "license", size("licenses")), expected)
    assert has_clashing_columns(result)


def test_reads_templates_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(generate_text("house rules"))
    docs = create_texts_df(spark, [(1, f"Terms: {generate_text('house rules')}")])
    assert (
        find_licenses(docs, read_templates(spark, str(tmp_path))).first().license
        == "House-1.0"
    )


def test_ties_and_empty_inputs(spark):
    docs = create_texts_df(spark, [(1, "free to use")])
    tied_templates = [("b", "Free to use"), ("a", "free, to use")]
    assert (
        find_licenses(docs, [*tied_templates, ("c", "free"), ("d", None)])
        .first()
        .license
        == "a"
    )
    assert find_licenses(docs, []).first().licenses == []
    assert find_licenses(create_texts_df(spark, [])).isEmpty()
