"""Integration tests for the corpus pipeline. All documents and the email address are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from meterlake.sources.scratch import written
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    has_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)

QUESTION = generate_text("question", 30)
CLEAN_DOCS = [
    (n, generate_text(n, 200, lang), lang, f"src{n % 20}")
    for n, lang in enumerate(["en", "de"] * 30)
]
LONG_TEXT = generate_text("nearly copied", 20_000)
INJECTED_DOCS = {
    100: "12 34 ...",
    101: CLEAN_DOCS[0][1].upper(),
    102: LONG_TEXT,
    103: f"{LONG_TEXT} more",
    104: f"{generate_text('before')} {QUESTION}",
    105: f"{generate_text('private')} write to jo@example.org",
}


@pytest.fixture
def tables(spark, tmp_path):
    create_texts_df(spark, [(1, QUESTION)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_changes_only_expected_documents(spark, tables):
    docs = create_documents_df(
        spark, CLEAN_DOCS + [(*row, "en", "src0") for row in INJECTED_DOCS.items()]
    )
    docs.write.parquet(f"{tables}/documents.parquet")
    for (name, stage), changed_ids in zip(
        corpus_pipeline.STAGES, [{100}, {101, 103}, {104}, {105}]
    ):
        result = written(stage(spark, docs, tables), name)
        assert result.dtypes == docs.dtypes
        assert {
            row.doc_id for row in docs.exceptAll(result).collect()
        } == changed_ids, name
        docs = result
    redacted_row = docs.filter("doc_id = 105").first()
    assert redacted_row.text.endswith(
        "write to [EMAIL]"
    ) and redacted_row.n_chars == len(redacted_row.text)

    mixture = corpus_pipeline.run(spark, tables).collect()
    cleaned_rows = set(docs.collect())
    assert {row[: len(docs.columns)] for row in mixture} <= cleaned_rows
    total_words = sum(len(row.text.split()) for row in cleaned_rows)
    assert sum(row.tokens_taken for row in mixture) == int(0.8 * total_words)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(*row, None if row[0] == 9 else "en", None) for row in EDGE_CASE_TEXTS]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    result = stage(spark, docs, tables)
    assert result.columns[: len(docs.columns)] == docs.columns and has_clashing_columns(
        result
    )
    assert stage(spark, create_documents_df(spark, []), tables).isEmpty()
