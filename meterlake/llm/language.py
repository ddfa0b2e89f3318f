"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalized so that a text scores 1 against itself. Passages from the training texts serve as
Nyström landmarks: a text's features are its kernel values against the landmarks, and a one-vs-rest
ridge regression is fitted for each language.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from meterlake.llm.batches import (
    BLOCK_SIZE,
    make_chunk_udf,
    iter_text_chunks,
    decode_utf8,
)
from meterlake.llm.columns import unique_column_name, with_column_evaluated_once
from meterlake.sources.scratch import written

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Lengths in characters. The short ones train the model on short texts, which are harder to classify.
_LANDMARK_LENGTHS = (30, 100, 300, 1000)
_EXCERPT_LENGTHS = (10, 20, 50, 200)

# Number of partitions for the bounded training sample. Each task returns one small matrix.
_TRAINING_TASKS = 8
_MATRIX_BATCH_SIZE = 32

# The raw scores for a text in a known language sum to about 1.
_MIN_TOTAL_SCORE = 0.4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Landmarks:
    """The sorted n-gram hashes of all landmarks, and each landmark's indices into that array."""

    longest_gram: int
    grams: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(cls, passages: Sequence[str], longest_gram: int) -> Landmarks:
        spectra = [_hash_ngrams(passage, longest_gram) for passage in passages]
        grams = np.unique(np.concatenate(spectra))
        return cls(
            longest_gram,
            grams,
            [np.searchsorted(grams, spectrum) for spectrum in spectra],
        )

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``texts`` (rows) and the landmarks (columns)."""
        sizes = np.array([len(gram_indices) for gram_indices in self.members])
        grams = np.concatenate(self.members)
        landmark_ids = np.repeat(np.arange(len(sizes)), sizes)
        blocks = []
        for presence, mask, norms in _iter_presence_matrices(
            texts, self.grams, self.longest_gram
        ):
            landmarks = np.zeros((presence.shape[1], len(sizes)), "f4")
            landmarks[
                (np.cumsum(mask) - 1)[grams[mask[grams]]], landmark_ids[mask[grams]]
            ] = 1
            blocks.append(
                presence.astype("f4") @ landmarks / norms[:, None] / np.sqrt(sizes)
            )
        return np.vstack(blocks)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: sorted landmark n-gram hashes, with a weight per n-gram and language.

    The weights are the product of the landmarks' presence matrix and the ridge coefficients, so a
    single matrix multiplication both evaluates a batch's kernel and applies the regression.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's top-scoring language and its share of the total positive score.

        The total is floored at ``_MIN_TOTAL_SCORE``, so confidence stays low when all scores are
        small, as with an unknown script.
        """
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        batch_scores = []
        for presence, mask, norms in _iter_presence_matrices(
            texts, self.grams, self.longest_gram
        ):
            # Every padded text contains a space, so matching only that n-gram carries no signal.
            scales = (presence.sum(axis=1) > 1) / norms
            batch_scores.append(presence @ self.weights[mask] * scales[:, None])
        # Round so that ties don't depend on the floating-point summation order within a batch.
        scores = np.vstack(batch_scores).round(9)
        confidences = scores.max(axis=1).clip(0) / scores.clip(0).sum(axis=1).clip(
            _MIN_TOTAL_SCORE
        )
        return [
            (
                (self.languages[best], confidence)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best, confidence in zip(
                texts, scores.argmax(axis=1), confidences.tolist()
            )
        ]


def fit(
    labelled_docs: DataFrame,
    rows_per_language: int = 600,
    num_landmarks: int = 512,
    longest_gram: int = 4,
    reg_param: float = 0.01,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on up to ``rows_per_language`` distinct texts per language, sampled by hash.

    ``num_landmarks`` is split evenly across the languages, of which there may be at most
    ``MAX_LANGUAGES``. Rows with a null label or no letters are ignored, and duplicates count once.
    If no training data remains, the model has no languages and always predicts ``und``.
    """
    valid_rows = labelled_docs.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample, languages = _sample_per_language(valid_rows, rows_per_language, seed)
    if not languages:
        return LanguageModel((), longest_gram, np.empty(0, "u4"), np.empty((0, 0)))

    passages = _select_landmarks(sample, max(1, num_landmarks // len(languages)))
    basis = Landmarks.of(passages, longest_gram)
    moments = _compute_moments(sample, basis, languages)
    penalty = reg_param * basis.kernel(passages) + 1e-8 * np.eye(len(passages))
    ktk, kty = np.hsplit(moments, [len(passages)])
    coefficients = np.linalg.solve(ktk + penalty, kty)
    weights = np.zeros((len(basis.grams), len(languages)))
    for gram_indices, landmark_coefs in zip(basis.members, coefficients):
        weights[gram_indices] += landmark_coefs / np.sqrt(len(gram_indices))
    return LanguageModel(languages, longest_gram, basis.grams, weights)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict the language of the full ``text`` as a struct of ``lang_pred`` and ``score``.

    Null texts and texts with no letters get ``und`` with score 0. Ties are broken alphabetically
    by language.
    """
    predict_udf = make_chunk_udf(
        lambda texts: model.predict([decode_utf8(text) for text in texts]),
        "lang_pred string, score double",
    )
    return predict_udf(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the ``predict_language`` fields to every row, replacing columns with the same names.

    Duplicate rows are preserved, texts are never truncated, and empty input produces empty output.
    """
    prediction = predict_language(col(text_col), model)
    pred_col = unique_column_name(docs, "language")
    fields = {field: col(pred_col)[field] for field in ("lang_pred", "score")}
    return (
        with_column_evaluated_once(docs, pred_col, prediction)
        .withColumns(fields)
        .drop(pred_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text_col: str = "text",
    fill_col: str | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. The default threshold keeps bilingual
    texts, which score about 0.5. Null texts and texts with no letters are always dropped. A model
    with no languages cannot classify the remaining rows, so they are all kept. Rows are unchanged,
    except that nulls in ``fill_col`` are filled with the predicted language.
    """
    if not model.languages:
        return docs.filter(col(text_col).cast("string").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "language")
    is_allowed = col(pred_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    scored = with_column_evaluated_once(
        docs, pred_col, predict_language(col(text_col), model)
    )
    if fill_col:
        scored = scored.withColumn(
            fill_col, coalesce(fill_col, col(pred_col)["lang_pred"])
        )
    return scored.filter(is_allowed & (col(pred_col)["score"] >= min_score)).drop(
        pred_col
    )


def _sample_per_language(
    rows: DataFrame, size: int, seed: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a sample stratified by language, and the sorted language labels.

    Each language's texts are hashed into ``size`` buckets, and the lowest hash in each is sampled.
    Selection uses only the hashes, so only the sampled texts are shuffled.
    """
    rows = rows.withColumn("draw", xxhash64(lit(seed), "text"))
    min_hashes = rows.groupBy("lang", pmod("draw", lit(size))).agg(
        F.min("draw").alias("draw")
    )
    min_hashes = written(min_hashes.select("lang", "draw"), "language-draws")
    languages = min_hashes.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    sample = rows.join(broadcast(min_hashes), ["lang", "draw"], "left_semi").distinct()
    return written(sample, "language-sample"), tuple(
        sorted(row.lang for row in languages)
    )


def _select_landmarks(sample: DataFrame, max_per_language: int) -> list[str]:
    """Select up to ``max_per_language`` passages per language, with random lengths and offsets."""

    def hash_bucket(salt: str, num_buckets: Column | int) -> Column:
        return pmod(F.hash("draw", lit(salt)), lit(num_buckets))

    length = lit(list(_LANDMARK_LENGTHS))[hash_bucket("length", len(_LANDMARK_LENGTHS))]
    start = hash_bucket("start", greatest(F.length("text") - length, lit(1)))
    passage = substring("text", start + 1, length)
    buckets = sample.groupBy("lang", hash_bucket("slot", max_per_language))
    return sorted(row[-1] for row in buckets.agg(min_by(passage, "draw")).collect())


def _compute_moments(
    sample: DataFrame, basis: Landmarks, languages: Sequence[str]
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the examples' kernel matrix and Y their one-hot labels."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(basis.members), len(basis.members) + len(languages)))
        for batch in batches:
            labels = map(languages.index, batch["lang"].to_pylist())
            for texts in iter_text_chunks(batch["text"]):
                kernel = basis.kernel(
                    [
                        example
                        for text in texts
                        for example in _make_training_examples(text)
                    ]
                )
                targets = np.eye(len(languages))[[next(labels) for _ in texts]]
                targets = targets.repeat(len(kernel) // len(texts), axis=0)
                moments += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"moments": [moments.tobytes()]})

    partials = (
        sample.repartition(_TRAINING_TASKS)
        .mapInArrow(accumulate, "moments binary")
        .collect()
    )
    return sum(np.frombuffer(row.moments) for row in partials).reshape(
        len(basis.members), -1
    )


def _make_training_examples(encoded: bytes) -> list[str]:
    """Return the full training text and a random excerpt for each of ``_EXCERPT_LENGTHS``."""
    text = decode_utf8(encoded)
    rng = random.Random(encoded)
    starts = [rng.randrange(max(1, len(text) - length)) for length in _EXCERPT_LENGTHS]
    return [
        text,
        *(
            text[start : start + length]
            for start, length in zip(starts, _EXCERPT_LENGTHS)
        ),
    ]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps all code points but letters and combining marks to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.full_like(code_points, ord(" "))
    for match in regex.finditer(
        r"[\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "replace")
    ):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    return table


def _hash_ngrams(text: str, longest_gram: int) -> np.ndarray:
    """Return the spectrum of ``text``: the sorted, distinct hashes of its character n-grams.

    The text is first normalized to lowercase words, separated and padded by single spaces.
    """
    text = f" {text} ".lower()
    spectrum = code_points = np.empty(0, "u4")
    for start in range(0, len(text), BLOCK_SIZE):
        block = np.frombuffer(
            text[start : start + BLOCK_SIZE].encode("utf-32-le"), "<u4"
        )
        code_points = np.concatenate(
            [code_points[-longest_gram:], _build_letter_table().take(block)]
        )
        in_word = code_points != ord(" ")
        code_points = code_points[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        ngram_hashes = [code_points]
        for offset in range(1, longest_gram):
            ngram_hashes.append(
                ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + code_points[offset:]
            )
        hashes = np.sort(np.concatenate([spectrum, *ngram_hashes]))
        spectrum = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
    return spectrum


def _iter_presence_matrices(
    texts: Sequence[str], grams: np.ndarray, longest_gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram presence matrix, column mask and text norms for each batch of ``texts``.

    The matrix has columns only for the ``grams`` that occur in the batch, as given by the mask.
    """
    for start in range(0, len(texts), _MATRIX_BATCH_SIZE):
        indices_per_text = []
        sizes = []
        mask = np.zeros(len(grams), bool)
        for text in texts[start : start + _MATRIX_BATCH_SIZE]:
            spectrum = _hash_ngrams(text, longest_gram)
            positions = np.searchsorted(grams[:-1], spectrum)
            indices_per_text.append(positions[grams[positions] == spectrum])
            sizes.append(len(spectrum))
            mask[indices_per_text[-1]] = True
        column_indices = np.cumsum(mask) - 1
        presence = np.zeros((len(indices_per_text), column_indices[-1] + 1))
        for row, gram_indices in zip(presence, indices_per_text):
            row[column_indices[gram_indices]] = 1
        yield presence, mask, np.sqrt(sizes)
