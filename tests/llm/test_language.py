"""Tests for language identification on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from meterlake.llm import language, queries
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    has_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)

LABELLED_DOCS = [
    (0, generate_text(seed, 60, lang), lang, "s")
    for seed in range(30)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        (1, None, "xx", "s"),
        (2, "123", "yy", "s"),
        (3, generate_text(0), None, "s"),
    ]
    return language.fit(
        with_clashing_columns(create_documents_df(spark, LABELLED_DOCS + invalid_docs))
    )


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions = queries.predicted_languages(spark, medium_dir).join(docs, "doc_id")
    accuracy_expr = avg((col("lang") == col("lang_pred")).cast("int"))
    row_count, accuracy, min_score, max_score = (
        predictions.filter("held_out")
        .agg(count("*"), accuracy_expr, F.min("score"), F.max("score"))
        .first()
    )
    assert row_count > 200 and accuracy > 0.98 and 0 <= min_score <= max_score <= 1


def test_kernel_is_cosine_similarity_of_ngram_sets():
    def get_ngrams(text):
        padded = f" {text} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    landmarks = ["abab cd", "ünd so"]
    samples = ["ab ab ab", "so cd", "zzz"]
    expected = [
        [
            len(get_ngrams(a) & get_ngrams(b))
            / (len(get_ngrams(a)) * len(get_ngrams(b))) ** 0.5
            for b in landmarks
        ]
        for a in samples
    ]
    assert np.allclose(language.Landmarks.of(landmarks, 3).kernel(samples), expected)


def test_classifies_short_texts_and_uses_end_of_long_text(model):
    samples = [
        (lang, generate_text(f"new {seed}", 3, lang))
        for seed in range(40)
        for lang in SYLLABLES
    ]
    predictions = model.predict([text for _, text in samples])
    assert (
        np.mean(
            [
                lang == predicted_lang
                for (lang, _), (predicted_lang, _) in zip(samples, predictions)
            ]
        )
        > 0.95
    )
    assert (
        model.predict(["the " * 100_000 + generate_text("end", 200, "ru")])[0][0]
        == "ru"
    )


def test_fit_is_invariant_to_duplicates_and_row_order(spark, model):
    refit_model = language.fit(
        create_documents_df(
            spark, LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 500
        ).repartition(5)
    )
    assert refit_model.languages == model.languages == ("de", "en", "ru")
    assert np.allclose(refit_model.weights, model.weights, atol=1e-6)


def test_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        create_texts_df(spark, [*EDGE_CASE_TEXTS, (11, "ελληνικά")])
    )
    result = language.identify_languages(docs.withColumn("score", lit("old")), model)
    assert_rows_equal(
        result.filter("lang_pred = 'und'").select("doc_id", "score"),
        [(n, 0.0) for n in (1, 2, 3, 4)],
    )
    assert result.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_TEXTS) + 1

    filtered_docs = language.filter_by_language(docs, model, ["en"])
    ids = [row.doc_id for row in filtered_docs.select("doc_id").collect()]
    assert (
        {6, 10, None} <= set(ids)
        and not {1, 2, 3, 4, 11} & set(ids)
        and ids.count(9) == 2
    )
    assert filtered_docs.columns == docs.columns and has_clashing_columns(filtered_docs)


def test_fills_only_missing_labels(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(1, lang="ru"), None, "s"),
            (2, generate_text(2), "en-GB", "s"),
        ],
    )
    filtered_docs = language.filter_by_language(docs, model, fill_col="lang")
    assert_rows_equal(filtered_docs.select("doc_id", "lang"), [(1, "ru"), (2, "en-GB")])


def test_unseen_script_scores_zero(model):
    assert model.predict(["ελληνικά και άλλα"]) == [("de", 0.0)]


def test_empty_training_and_prediction_inputs(spark, model):
    empty_model = language.fit(create_documents_df(spark, []))
    docs = create_texts_df(spark, [(1, "word"), (2, "1")])
    assert_rows_equal(
        language.identify_languages(docs, empty_model).select("lang_pred"),
        [("und",)] * 2,
    )
    assert_rows_equal(language.filter_by_language(docs, empty_model), [(1, "word")])
    assert language.identify_languages(create_texts_df(spark, []), model).isEmpty()
