"""Detection of benchmark contamination in training documents using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share
a fingerprint, so each text has few of them. Identical windows always have the same fingerprint, so
there are no false negatives. Document fingerprints are joined with benchmark fingerprints, and each
candidate match is expanded into the windows it covers, whose words are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    split,
)
from xxhash import xxh3_64_intdigest

from meterlake.llm.batches import make_text_udf, iter_word_blocks
from meterlake.llm.columns import (
    total_span_length,
    document_key,
    merged_spans,
    span,
    unique_column_name,
)
from meterlake.operators.matching import broadcast_if_small
from meterlake.sources.scratch import written

# Words consist of ASCII digits, lowercased ASCII letters and any non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint: long, length: int, start: int, passage: binary>>"
)

# The Bloom filter uses 0.5 to 32 MB. Each fingerprint sets three bits in one 64-bit word.
_SIEVE_WORDS = (1 << 16, 1 << 22)
_BLOOM_BIT_SHIFTS = (0, 6, 12)
_BLOOM_WORD_SHIFT = 18


class _PassageFingerprint(NamedTuple):
    """A ``passage`` at word offset ``start`` whose ``length``-word windows share a fingerprint."""

    fingerprint: int
    length: int
    start: int
    passage: bytes


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of a benchmark item; a shorter item is a single
    window. A document word matches if it lies within an occurrence of a window. The document is
    contaminated if at least ``min_percent`` of its words, and at least one, match. ``gram_words``
    affects only performance: longer k-grams produce more fingerprints, and shorter ones produce
    more false-positive candidates.
    """

    window_words: int = 13
    min_percent: float = 5
    gram_words: int = 8

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("Windows and grams need at least one word")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    Returns the document id, ``n_words``, the merged matching ``spans`` as word offsets, their total
    length ``n_hit``, the sorted ``item_ids`` and ``contaminated``. Null and empty texts have zero
    words. Duplicate documents are preserved. Benchmark rows with the same ``item_id`` count as one
    item, and items with a null id can match but are not listed. Texts may be any length, and extra
    columns are ignored. An empty benchmark matches nothing, and empty input produces empty output.
    """
    word_counts, overlaps = _compute_overlaps(docs, benchmark, rule, id_col, text_col)
    return word_counts.join(overlaps, ["key", "n_words"], "left").select(
        col("key.id").alias(id_col),
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_overlaps`` flags as contaminated, preserving all columns."""
    _, overlaps = _compute_overlaps(docs, benchmark, rule, id_col, text_col)
    key_col = unique_column_name(docs, "key")
    contaminated_keys = written(
        overlaps.filter("contaminated").select(col("key").alias(key_col)), "dropped"
    )
    contaminated_keys = broadcast_if_small(contaminated_keys, contaminated_keys.count())
    return docs.join(
        contaminated_keys, document_key(id_col, text_col) == col(key_col), "left_anti"
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``n_words`` for all rows, and overlap statistics for matching documents."""
    item_fingerprints = written(
        _fingerprint_benchmark(benchmark, rule), "benchmark-marks"
    )
    scanned_docs = written(
        _fingerprint_documents(docs, item_fingerprints, rule, id_col, text_col),
        "document-marks",
    )

    doc_fingerprints = scanned_docs.select("key", "n_words", inline("marks"))
    candidates = doc_fingerprints.join(
        item_fingerprints, ["fingerprint", "length"], "left_semi"
    )
    item_windows = (
        _expand_windows(item_fingerprints).select("window", "item_id").distinct()
    )
    # Materializing gives both join sides their own shuffle, so Spark can split skewed window keys.
    matches = _expand_windows(candidates).join(
        written(item_windows, "benchmark-windows"), "window"
    )
    overlaps = (
        matches.groupBy("key", "n_words")
        .agg(
            collect_set(span(col("start"), col("start") + col("length"))).alias(
                "spans"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("spans", merged_spans(col("spans")))
        .withColumn("n_hit", total_span_length(col("spans")))
        .withColumn(
            "contaminated", col("n_hit") * 100 >= col("n_words") * rule.min_percent
        )
    )
    return scanned_docs.drop("marks"), overlaps


def _fingerprint_benchmark(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    def fingerprint_item(text: bytes) -> list[_PassageFingerprint]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        return list(
            _winnow(words, {min(len(words), rule.window_words)}, rule.gram_words)
        )

    return benchmark.select(
        "item_id",
        inline(make_text_udf(fingerprint_item, _FINGERPRINTS_SCHEMA)(col("text"))),
    )


def _fingerprint_documents(
    docs: DataFrame,
    item_fingerprints: DataFrame,
    rule: ContaminationRule,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Winnow each document, keeping only fingerprints that pass the benchmark's Bloom filter."""
    length_counts = dict(item_fingerprints.groupBy("length").count().collect())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, sum(length_counts.values()))
    )

    def fingerprint_document(text: bytes) -> tuple:
        fingerprints = []
        for offset, words in iter_word_blocks(
            text.translate(_NORMALIZATION_TABLE), rule.window_words - 1
        ):
            block_fingerprints = _winnow(
                words, length_counts, rule.gram_words, bloom_filter.value
            )
            fingerprints += (
                fp._replace(start=offset + fp.start) for fp in block_fingerprints
            )
        return offset + len(words), fingerprints

    result = make_text_udf(
        fingerprint_document, f"n_words long, marks {_FINGERPRINTS_SCHEMA}"
    )(col(text_col))
    keyed_docs = docs.select(
        document_key(id_col, text_col).alias("key"), result.alias("found")
    )
    return keyed_docs.select("key", "found.*")


def _winnow(
    words: list[bytes],
    window_lengths: Collection[int],
    gram_words: int,
    bloom_filter: np.ndarray | None = None,
) -> Iterator[_PassageFingerprint]:
    """Yield the passage fingerprints of ``words`` for each length in ``window_lengths``."""
    word_hashes = min_hashes = np.fromiter(
        map(xxh3_64_intdigest, words), "u8", len(words)
    )
    for length in range(1, min(max(window_lengths, default=0), len(words)) + 1):
        if length > gram_words:
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        elif length > 1:
            min_hashes = min_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length - 1 :]
        if length not in window_lengths:
            continue
        bounds = np.flatnonzero(
            np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
        )
        fingerprints = min_hashes[bounds[:-1]].view("i8")
        candidate_runs = (
            range(len(fingerprints))
            if bloom_filter is None
            else _probe_bloom_filter(fingerprints, bloom_filter)
        )
        for run in candidate_runs:
            passage = b" ".join(words[bounds[run] : bounds[run + 1] + length - 1])
            yield _PassageFingerprint(fingerprints[run], length, bounds[run], passage)


def _build_bloom_filter(fingerprints: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of ``fingerprints`` to discard nearly all non-matches before the join.

    The filter size is capped. A benchmark that saturates it only sends more false positives to the
    join.
    """
    size = int(np.clip(1 << count.bit_length(), *_SIEVE_WORDS))
    word_index = shiftright("fingerprint", _BLOOM_WORD_SHIFT).bitwiseAND(size - 1)
    mask_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    word_masks = fingerprints.groupBy(word_index).agg(bit_or(expr(mask_sql))).toArrow()
    bloom_filter = np.zeros(size, "i8")
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom_filter


def _probe_bloom_filter(
    fingerprints: np.ndarray, bloom_filter: np.ndarray
) -> np.ndarray:
    words = bloom_filter[(fingerprints >> _BLOOM_WORD_SHIFT) & (len(bloom_filter) - 1)]
    might_contain = 1
    for shift in _BLOOM_BIT_SHIFTS:
        might_contain = might_contain & (words >> ((fingerprints >> shift) & 63))
    return np.flatnonzero(might_contain)


def _expand_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each passage into one row per window, with the window's text and ``start``."""
    words = split(col("passage").cast("string"), " ")
    offsets = sequence(lit(0), F.size("words") - col("length"))
    window = array_join(F.slice("words", col("skip") + 1, col("length")), " ")
    return (
        fingerprints.withColumn("words", words)
        .withColumn("skip", explode(offsets))
        .withColumns({"window": window, "start": col("start") + col("skip")})
        .drop("passage", "words", "skip")
    )
