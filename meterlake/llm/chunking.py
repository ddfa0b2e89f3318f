"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima.
Boundaries therefore depend only on nearby bytes, so an insertion changes only the adjacent chunks.
Unlike splitting on a fixed bit pattern, local minima avoid both tiny chunks, which would match by
chance, and huge chunks, which could hide a duplicate passage.

A passage of very short words may contain too few bytes of complete chunks. Only those passages get
their own digest, which guarantees that a duplicate with enough words is never missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    cume_dist,
    lit,
    rank,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from meterlake.llm.batches import BLOCK_SIZE, iter_text_chunks
from meterlake.llm.columns import (
    total_span_length,
    document_key,
    let,
    merged_spans,
    span,
    unique_column_name,
)
from meterlake.sources.scratch import written

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], "u2"
)
_GEAR_WINDOW = 16

# In multiples of `reach`. Ordinary text rarely goes this far without a local minimum.
_MAX_CHUNK_FACTOR = 5

# Added to the hash so that boundaries fall between words if possible, and never inside a character.
_MID_WORD_PENALTY = np.array(
    [(not bytes([byte]).isspace()) << 16 for byte in range(256)], "u4"
)
_MID_CHARACTER_PENALTY = np.array([(byte >> 6 == 2) << 17 for byte in range(256)], "u4")

_WORD_BYTES = (_MID_WORD_PENALTY > 0).tobytes()


def deduplicate_passages(
    docs: DataFrame,
    min_bytes: int = 120,
    reach: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
) -> DataFrame:
    """Remove duplicate passages from ``docs``, keeping the first occurrence by id, then position.

    Chunk boundaries are more than ``reach`` bytes apart, and about twice that on average. A
    duplicate passage is a run of previously seen chunks totalling at least ``min_bytes``. About 40
    bytes remain at each end of a duplicate, because their chunks extend past it. A duplicate of
    ``min_words`` words is always detected, however short the words: if chunk matching could miss
    it, it is matched as a whole. All rows are returned, with these columns added or replaced:

    - ``removed_spans`` and ``removed_bytes``: what was removed, in UTF-8 bytes of the original text;
    - ``shared_bytes``: the size of the row's duplicated passages, including first occurrences.

    Null and empty texts are unchanged, and long texts are chunked in full. Null ids sort last. Rows
    with the same id and text count as one document and get the same result. Empty input produces
    empty output.
    """
    duplicate_chunks = _find_duplicate_chunks(
        build_content_chunks(docs, reach, id_col, text_col, min_bytes, min_words)
    )
    chunk_span = span(col("start"), col("start") + col("length"))
    chunk_span = chunk_span.withField("whole", col("whole"))

    def merge_into_passages(spans: Column) -> Column:
        runs = merged_spans(F.filter(spans, lambda s: ~s["whole"]))
        long_runs = F.filter(runs, lambda run: run["end"] - run["start"] >= min_bytes)
        whole_spans = F.filter(spans, lambda s: s["whole"])
        combined = concat(
            long_runs, transform(whole_spans, lambda s: s.dropFields("whole"))
        )
        return let(combined, merged_spans)

    key_col = unique_column_name(docs, "key")
    passages_col = unique_column_name(docs, "found")
    # A document's chunks are spread across all tasks, so map-side aggregation would not help.
    doc_passages = (
        duplicate_chunks.repartition("id", "checksum")
        .groupBy("id", "checksum")
        .agg(
            collect_set(chunk_span).alias("shared"),
            collect_set(when(col("seen_before"), chunk_span)).alias("removed"),
        )
        .select(
            struct("id", "checksum").alias(key_col),
            struct(
                merge_into_passages(col("removed")).alias("removed"),
                total_span_length(merge_into_passages(col("shared"))).alias("shared"),
            ).alias(passages_col),
        )
    )
    doc_passages = written(doc_passages, "repeats").filter(
        col(passages_col)["shared"] > 0
    )

    removed_spans = coalesce(col(passages_col)["removed"], array())
    output_columns = {
        text_col: _remove_spans(col(text_col).cast("string"), removed_spans),
        "removed_spans": removed_spans,
        "removed_bytes": total_span_length(removed_spans),
        "shared_bytes": coalesce(col(passages_col)["shared"], lit(0)),
    }
    joined = docs.join(
        doc_passages, document_key(id_col, text_col) == col(key_col), "left"
    )
    return joined.withColumns(output_columns).drop(key_col, passages_col)


def build_content_chunks(
    docs: DataFrame,
    reach: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 120,
    min_words: int = 50,
) -> DataFrame:
    """Return a row per chunk: document ``id`` and ``checksum``, ``start``, ``length``, ``digest``.

    Each window of ``min_words`` words that is not guaranteed to contain ``min_bytes`` of identical
    chunks in every context also gets a row, with ``whole`` set.

    Duplicates are also flagged within each batch: ``follows`` is set if an identical chunk occurs
    earlier in the batch, and ``leads`` if one occurs later.
    """
    if reach < 4:
        raise ValueError("The reach must span a whole character: 4 bytes or more")
    if min_words < 1:
        raise ValueError("A passage must have at least one word")
    keyed_docs = docs.select(
        document_key(id_col, text_col).alias("key"),
        col(text_col).cast("string").alias("text"),
    ).select("key.*", "text")
    schema = (
        f"id {keyed_docs.schema['id'].dataType.simpleString()}, checksum int, "
        "start int, length int, digest long, whole boolean, follows boolean, leads boolean"
    )
    chunker = partial(
        _chunk_batches, reach=reach, min_bytes=min_bytes, min_words=min_words
    )
    return keyed_docs.mapInArrow(chunker, schema)


def find_chunk_boundaries(text: bytes, reach: int) -> np.ndarray:
    """Return the start offset of each chunk in ``text``, followed by the text length."""
    return _add_forced_boundaries(text, _find_content_boundaries(text, reach), reach)


def _find_content_boundaries(text: bytes, reach: int) -> np.ndarray:
    """Return the start and end offsets of ``text`` and the local hash minima between them."""
    if len(text) <= 2 * reach:
        return np.unique([0, len(text)])
    cuts = [[0]]
    for start in range(0, len(text) - reach, BLOCK_SIZE):
        offset = max(0, start - reach - _GEAR_WINDOW)
        minima = offset + _find_local_minima(
            text[offset : start + BLOCK_SIZE + reach], reach
        )
        cuts.append(minima[minima >= start])
    return np.concatenate([*cuts, [len(text)]])


def _add_forced_boundaries(text: bytes, cuts: np.ndarray, reach: int) -> np.ndarray:
    # Text that repeats every few bytes has no local minima. Split it into evenly sized chunks, at
    # word boundaries if possible, so that the resulting chunks repeat too.
    pattern = re.compile(
        rb"(?s).{%d}(?:\S{0,%d}\s|[\x80-\xbf]*+)(?=.)" % (2 * reach, reach)
    )
    gaps = np.flatnonzero(cuts[1:] - cuts[:-1] > _MAX_CHUNK_FACTOR * reach)
    forced = [
        match.end()
        for gap in gaps
        for match in pattern.finditer(text, *cuts[gap : gap + 2])
    ]
    return np.union1d(cuts, forced) if forced else cuts


def _find_local_minima(text: bytes, reach: int) -> np.ndarray:
    """Return offsets with the lowest cost within ``reach`` on both sides, breaking ties leftmost."""
    data = np.frombuffer(text, "u1")
    # Vectorized hash = (hash << 1) + gear[byte]. Each iteration doubles the window width.
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    cost = (
        hashes[:-1]
        + _MID_WORD_PENALTY.take(data[:-1])
        + _MID_CHARACTER_PENALTY.take(data[1:])
    )

    window_min, width = cost, 1
    while width < reach:
        step = min(width, reach - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    center = cost[reach:-reach]
    cuts = np.flatnonzero(
        (center < window_min[: -reach - 1]) & (center <= window_min[reach + 1 :])
    )
    return cuts + reach + 1


def _find_short_passages(
    text: bytes, cuts: np.ndarray, reach: int, min_bytes: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the ``min_words``-word windows chunk matching could miss.

    A content-defined boundary appears in every copy of a window if all bytes that determine it lie
    inside the window. Two such ``cuts`` at least ``min_bytes`` apart therefore guarantee that a
    duplicate of the window is detected.
    """
    in_word = np.frombuffer(b"\0" + text.translate(_WORD_BYTES) + b"\0", bool)
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    ends = word_boundaries[2 * min_words - 1 :: 2]
    starts = word_boundaries[::2][: len(ends)]
    # For each boundary, the minimum window end that guarantees a matching run starting there.
    padded_cuts = np.append(cuts, len(text))
    min_ends = (
        padded_cuts[cuts.searchsorted(padded_cuts + max(min_bytes, 1))] + reach + 1
    )
    is_short = ends < min_ends[cuts.searchsorted(starts + reach + _GEAR_WINDOW)]
    return starts[is_short], ends[is_short]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], reach: int, min_bytes: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        starts, lengths, digests, whole_flags = [], [], [], []
        for text in chain.from_iterable(iter_text_chunks(batch["text"])):
            content_cuts = _find_content_boundaries(text, reach)
            cuts = _add_forced_boundaries(text, content_cuts, reach)
            short_spans = _find_short_passages(
                text, content_cuts, reach, min_bytes, min_words
            )
            begins, ends = np.concatenate(
                [(cuts[:-1], cuts[1:]), short_spans], axis=1, dtype="i4"
            )
            chunks = (
                text[begin:end]
                for begin, end in zip(memoryview(begins), memoryview(ends))
            )
            digests.append(np.fromiter(map(xxh3_64_intdigest, chunks), "u8").view("i8"))
            starts.append(begins)
            lengths.append(ends - begins)
            whole_flags.append(np.arange(len(begins)) >= len(cuts) - 1)

        # Deduplicate documents, sorted in the order that determines the first occurrence.
        keys = batch.select(["id", "checksum"])
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        )
        sorted_keys = zip(*keys.take(order).to_pydict().values())
        unique_rows = list(dict(zip(sorted_keys, order.to_pylist())).values())
        doc_indices = np.repeat(unique_rows, [len(digests[row]) for row in unique_rows])
        start, length, digest, whole = (
            np.concatenate([values[row] for row in unique_rows])
            for values in (starts, lengths, digests, whole_flags)
        )

        digest_order = np.argsort(digest, kind="stable")
        duplicates = np.flatnonzero(np.diff(digest[digest_order]) == 0)
        follows, leads = np.zeros((2, len(digest)), bool)
        follows[digest_order[duplicates + 1]] = leads[digest_order[duplicates]] = True
        yield pa.record_batch(
            [
                *keys.take(doc_indices).columns,
                start,
                length,
                digest,
                whole,
                follows,
                leads,
            ],
            names=[
                "id",
                "checksum",
                "start",
                "length",
                "digest",
                "whole",
                "follows",
                "leads",
            ],
        )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks that occur more than once, flagging all but the first as ``seen_before``.

    A chunk that follows an identical one in its batch is already a known duplicate, so it is salted
    by document and offset to avoid skew. A digest's unsalted partition then holds one row per
    batch, however many documents share that digest.
    """
    salt = when(col("follows"), F.hash("id", "checksum", "start"))
    order_cols = col("id").asc_nulls_last(), "checksum", "start"
    digest_window = Window.partitionBy("digest", salt).orderBy(*order_cols)
    return chunks.select(
        "id",
        "checksum",
        "start",
        "length",
        "whole",
        (col("follows") | (rank().over(digest_window) > 1)).alias("seen_before"),
        (col("leads") | (cume_dist().over(digest_window) < 1)).alias("seen_later"),
    ).filter(col("seen_before") | col("seen_later"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``text``. Spans must be sorted and disjoint."""

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(data))
        parts = zip_with(
            starts, ends, lambda pos, end: substring(data, pos + 1, end - pos)
        )
        return array_join(parts.cast("array<string>"), "")

    return when(size(spans) == 0, text).otherwise(
        let(text.cast("binary"), concat_remaining)
    )
