"""Helpers for Python UDFs that process text columns in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate data is many times larger than the input text. To bound memory per task, process
# texts in chunks and split long texts into blocks.
CHUNK_BYTES = 1 << 19
CHUNK_TEXTS = 256
BLOCK_SIZE = 1 << 16

_WHITE_SPACE = re.compile(rb"\s")


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield chunks of UTF-8 encoded texts in input order, treating nulls as empty."""
    chunk, size_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size_bytes += len(chunk[-1])
        if size_bytes >= CHUNK_BYTES or len(chunk) == CHUNK_TEXTS:
            yield chunk
            chunk, size_bytes = [], 0
    if chunk:
        yield chunk


def iter_word_blocks(text: bytes, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """Split ``text`` into one or more blocks and yield ``(word_offset, words)`` for each.

    Each block starts with the last ``overlap`` words of the previous block.
    """
    start, word_offset, words = 0, 0, []
    while start <= len(text):
        boundary = _WHITE_SPACE.search(text, start + BLOCK_SIZE)
        end = boundary.start() if boundary else len(text)
        num_consumed = max(0, len(words) - overlap)
        word_offset = word_offset + num_consumed
        words = words[num_consumed:] + text[start:end].split()
        yield word_offset, words
        start = end + 1


def decode_utf8(text: bytes) -> str:
    """Decode ``text`` as UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


def make_chunk_udf(
    chunk_func: Callable[[list[bytes]], Iterable], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``chunk_func``, which returns one value per text in a chunk."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunk_results = [
            pa.array(list(chunk_func(chunk)), arrow_type)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(chunk_results, arrow_type).combine_chunks()

    batch_udf = arrow_udf(process_batch, spark_type)
    return lambda text: batch_udf(text.cast("string"))


def make_text_udf(
    text_func: Callable[[bytes], object], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``text_func`` to each text."""
    return make_chunk_udf(lambda texts: map(text_func, texts), return_type)
