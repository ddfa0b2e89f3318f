"""Word and token counts for budgeting a training mixture. Null text yields a null count."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, regexp_count, when
from tokenizers import Tokenizer

from meterlake.llm.batches import make_chunk_udf, decode_utf8
from meterlake.sources.files import HadoopFileSystem


def word_count(text: str) -> Column:
    """Count the words in the column ``text``, splitting on ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def token_count(spark: SparkSession, text: str, tokenizer_path: str) -> Column:
    """Count tokens in the column ``text`` with a ``tokenizers`` JSON file on any Hadoop filesystem.

    No special tokens, padding or truncation are applied, and special token strings in the input are
    tokenized as ordinary text.
    """
    definition = HadoopFileSystem(spark).read_text(tokenizer_path)

    def count_tokens(texts: list[bytes]) -> list[int]:
        tokenizer = _load_tokenizer(definition)
        return [
            len(tokenizer.encode(decode_utf8(raw_text), add_special_tokens=False))
            for raw_text in texts
        ]

    return when(isnotnull(text), make_chunk_udf(count_tokens, "long")(col(text)))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
