"""Tests for content-defined chunking and passage deduplication."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from itertools import compress, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from meterlake.llm import queries
from meterlake.llm.chunking import (
    _find_content_boundaries,
    build_content_chunks,
    find_chunk_boundaries,
    deduplicate_passages,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)


def split_into_chunks(text):
    return [
        text.encode()[start:end]
        for start, end in pairwise(find_chunk_boundaries(text.encode(), 16))
    ]


def find_unanchored_passages(data):
    """Yield 50-word spans whose own bytes don't define two boundaries at least 120 bytes apart."""
    words = list(re.finditer(rb"\S+", data))
    boundaries = _find_content_boundaries(data, 16).tolist()
    for first, last in zip(words, words[49:]):
        anchors = boundaries[
            bisect_left(boundaries, first.start() + 32) : bisect_left(
                boundaries, last.end() - 16
            )
        ]
        if not anchors or anchors[-1] - anchors[0] < 120:
            yield first.start(), last.end()


def reference_chunk_dedup(rows):
    seen_chunks, seen_passages = set(), set()
    for doc_id, text in sorted(rows):
        flagged_chunks = [
            (chunk in seen_chunks or bool(seen_chunks.add(chunk)), chunk)
            for chunk in split_into_chunks(text)
        ]
        runs = [
            (is_duplicate, b"".join(c for _, c in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        data = text.encode()
        keep_mask = [
            not is_duplicate or len(run) < 120
            for is_duplicate, run in runs
            for _ in run
        ]
        for start, end in find_unanchored_passages(data):
            if data[start:end] in seen_passages:
                keep_mask[start:end] = [False] * (end - start)
            seen_passages.add(data[start:end])
        yield doc_id, bytes(compress(data, keep_mask)).decode()


@settings(deadline=None, database=None)
@given(st.text("ab é😀\n", max_size=150), st.integers(4, 20))
def test_boundaries_are_local_minima_of_rolling_hash(text, radius):
    data, rolling_hash, costs = text.encode(), 0, []
    for byte, next_byte in pairwise(data):
        rolling_hash = (rolling_hash * 2 + xxh3_64_intdigest(bytes([byte]))) % 2**16
        costs.append((next_byte >> 6 == 2, not bytes([byte]).isspace(), rolling_hash))
    inner_minima = [
        i + 1
        for i in range(radius, len(costs) - radius)
        if min(range(i - radius, i + radius + 1), key=costs.__getitem__) == i
    ]
    boundaries = find_chunk_boundaries(data, radius).tolist()
    minima = sorted({0, *inner_minima, len(data)})
    long_gaps = [range(a + 1, b) for a, b in pairwise(minima) if b - a > 5 * radius]
    assert [
        boundary
        for boundary in boundaries
        if not any(boundary in gap for gap in long_gaps)
    ] == minima
    assert all(
        0 < len(data[a:b].decode().encode()) <= 5 * radius
        for a, b in pairwise(boundaries)
    )


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text("shifted", 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:5000]}NEW{text[5000:]}"))
        )
        <= 4
    )


def test_query_matches_sequential_reference(spark, medium_dir):
    rows = to_tuples(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    )
    result = queries.texts_without_repeats(spark, medium_dir).select("doc_id", "text")
    assert_rows_equal(result, reference_chunk_dedup(rows))


@pytest.mark.parametrize("lang", ["en", "ru"])
def test_deduplicates_fifty_word_passages_and_preserves_unique_texts(spark, lang):
    def make_text(doc_id):
        passage = (
            generate_text(f"passage {doc_id % 300}", 50, lang) if doc_id < 600 else ""
        )
        return f"{generate_text(doc_id, 40 + doc_id % 7, lang)} {passage} {generate_text(-doc_id - 1, 30, lang)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(900)]
    result = (
        deduplicate_passages(create_texts_df(spark, rows).repartition(7))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in result if row.shared_bytes] == list(range(600))
    assert [row.doc_id for row in result if row.text != make_text(row.doc_id)] == list(
        range(300, 600)
    )
    for row in result:
        assert len(row.text.encode()) + row.removed_bytes == len(
            make_text(row.doc_id).encode()
        )


@pytest.mark.parametrize("below", [10, 100, 1000])
def test_deduplicates_short_word_passages_and_preserves_unique_texts(spark, below):
    def make_numeric_text(seed, count):
        return " ".join(map(str, random.Random(seed).choices(range(below), k=count)))

    def make_text(doc_id):
        passage = make_numeric_text(
            f"passage {doc_id % 200 if doc_id < 400 else doc_id}", 51
        )
        return f"{make_numeric_text(f'a{doc_id}', doc_id % 37)} {passage} {make_numeric_text(f'z{doc_id}', doc_id % 9)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    result = (
        deduplicate_passages(create_texts_df(spark, rows).repartition(7))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in result if row.shared_bytes] == list(range(400))
    assert [row.doc_id for row in result if row.text != make_text(row.doc_id)] == list(
        range(200, 400)
    )
    for row in result:
        assert len(row.text) + row.removed_bytes == len(make_text(row.doc_id))
        for start, end in row.removed_spans:
            assert make_text(row.doc_id)[start:end] in make_text(row.doc_id - 200)


def test_passage_in_every_document_is_first_deduplicated_per_batch(spark):
    docs = create_texts_df(
        spark, [(doc_id, generate_text("everywhere")) for doc_id in range(600)]
    ).repartition(3)
    first_occurrence_counts = (
        build_content_chunks(docs).filter("NOT follows").groupBy("digest").count()
    )
    assert {row["count"] for row in first_occurrence_counts.collect()} == {3}
    assert_rows_equal(
        deduplicate_passages(docs).filter("text <> ''").select("doc_id"), [(0,)]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_edge_case_rows(spark, partitions):
    duplicates = [(20, LONG_TEXT), (None, generate_text("far id"))]
    docs = with_clashing_columns(
        create_texts_df(spark, duplicates + EDGE_CASE_TEXTS).repartition(partitions)
    )
    result = deduplicate_passages(docs)
    expected_originals = [
        (doc_id, "x" * 32 if doc_id == 7 else text) for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(
        result.select("doc_id", "text"),
        expected_originals + [(doc_id, "") for doc_id, _ in duplicates],
    )
    assert has_clashing_columns(result)


def test_empty_input(spark):
    assert deduplicate_passages(create_texts_df(spark, [])).isEmpty()
