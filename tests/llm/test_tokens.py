"""Tests for word and token counts."""

from __future__ import annotations

from tokenizers import Tokenizer, models, pre_tokenizers

from meterlake.llm.tokens import token_count, word_count
from tests.compare import assert_rows_equal
from tests.llm.corpus import create_texts_df


def test_counts_ignore_tokenizer_truncation(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    docs = create_texts_df(spark, [(1, None), (2, ""), (3, " ab\tba\naab ")])
    counts = docs.select("doc_id", word_count("text"), token_count(spark, "text", path))
    assert_rows_equal(counts, [(1, None, None), (2, 0, 0), (3, 3, 5)])
