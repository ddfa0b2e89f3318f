"""Sensitive text spans reported by the PII and secret scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from meterlake.llm.batches import make_chunk_udf, decode_utf8
from meterlake.llm.columns import with_column_evaluated_once

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean, score: double>>"


class Finding(NamedTuple):
    """The code point range ``[start, end)``, detected by a fixed pattern or by a model alone."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True
    score: float | None = None


Scanner = Callable[[list[str]], Iterable[list[Finding]]]


def with_findings(
    docs: DataFrame, output_col: str, scanner: Scanner, text_col: str
) -> DataFrame:
    """Run ``scanner`` on each text and add its findings to ``docs`` as ``output_col``."""
    scan_udf = make_chunk_udf(
        lambda texts: scanner([decode_utf8(text) for text in texts]), FINDINGS_SCHEMA
    )
    return with_column_evaluated_once(docs, output_col, scan_udf(col(text_col)))


def redact_column(text: Column, scanner: Scanner) -> Column:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``[EMAIL]``."""

    def redact_batch(encoded_texts: list[bytes]) -> list[str | None]:
        texts = [decode_utf8(encoded) for encoded in encoded_texts]
        return [
            mask_findings(*pair) if pair[1] else None
            for pair in zip(texts, scanner(texts))
        ]

    return coalesce(make_chunk_udf(redact_batch, "string")(text), text)


def mask_findings(text: str, findings: Sequence[Finding]) -> str:
    """Replace findings with placeholders. Overlapping findings share the earliest one's placeholder."""
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def merge_findings(
    text: str, confirmed: list[Finding], candidates: Sequence[Finding]
) -> list[Finding]:
    """Return all ``confirmed`` findings, plus any ``candidates`` they do not fully cover.

    A confirmed finding takes the score of a candidate with the same end offset.
    """
    if not candidates:
        return confirmed
    covered = bytearray(len(text))
    for finding in confirmed:
        covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
    scores_by_end = {finding.end: finding.score for finding in candidates}
    return [
        finding._replace(score=scores_by_end.get(finding.end)) for finding in confirmed
    ] + [
        finding
        for finding in candidates
        if covered.find(0, finding.start, finding.end) >= 0
    ]
