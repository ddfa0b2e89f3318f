"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regular expressions match the standard formats. A semi-Markov conditional random field (CRF) runs on
the same text and covers what they can't express: spelled-out addresses, IPv6, national phone
numbers and card numbers adjacent to other digits. It scores whole candidate segments by shape,
digit count, checksum and context, and jointly predicts all entity boundaries and kinds in a line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from meterlake.llm.findings import Finding, merge_findings, redact_column, with_findings
from meterlake.llm.pii_features import has_anchor, luhn_sum, iter_token_blocks
from meterlake.llm.semi_crf import Lattice, SemiCrf


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    return all(float(octet) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return (
        13 <= len(_extract_digits(text)) <= 19
        and luhn_sum(_extract_digits(text)) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# Pattern and validator for each PII kind. (*SKIP) doesn't affect the matches: it stops the engine
# from retrying at every later offset of a failed run, which would take quadratic time.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_PATTERNS)

_LATTICE_CHARACTERS = 4000


def fit(labeled_df: DataFrame, max_rows: int = 5000, epochs: int = 3) -> SemiCrf:
    """Train on up to ``max_rows`` hash-sampled rows of ``text`` and ground-truth ``spans``.

    Spans are structs of ``kind``, ``start`` and ``end``; null means no spans. Rows with null text
    are ignored. A model trained on empty input adds nothing to the regex matches.
    """
    training_df = labeled_df.select("text", "spans").filter(col("text").isNotNull())
    examples = []
    for text, spans in (
        training_df.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    ):
        for offset, line in _iter_candidate_lines(text):
            line_spans = [
                span for span in spans or () if 0 <= span.start - offset < len(line)
            ]
            gold = {
                (span.start - offset, span.end - offset): KINDS.index(span.kind)
                for span in line_spans
            }
            examples.append((line, gold))

    # Batch lines of similar length, since a lattice is as wide as its longest line.
    examples.sort(key=lambda example: -len(example[0]))
    lattices = []
    while examples:
        batch_size = max(1, _LATTICE_CHARACTERS // len(examples[0][0]))
        lattices.append(_build_lattice(*zip(*examples[:batch_size])))
        del examples[:batch_size]
    return SemiCrf.train(
        [lattice for lattice in lattices if len(lattice.first)], len(KINDS), epochs
    )


def find(docs: DataFrame, model: SemiCrf, text_col: str = "text") -> DataFrame:
    """Add or replace the ``personal_data`` column on every row, including duplicates.

    The column lists findings from the full, untruncated text, sorted by kind and then start; null
    or empty text has none. All regex matches are included, and those of different kinds may
    overlap. If segmentations tie, the model keeps the first. Empty input returns an empty DataFrame.
    """
    return with_findings(docs, "personal_data", partial(scan, model=model), text_col)


def redact(docs: DataFrame, model: SemiCrf, text_col: str = "text") -> DataFrame:
    """Replace PII detected by ``find`` with placeholders like ``[EMAIL]``, preserving nulls."""
    return docs.withColumn(
        text_col, redact_column(col(text_col), partial(scan, model=model))
    )


def scan(texts: Sequence[str], model: SemiCrf) -> list[list[Finding]]:
    """Return the PII findings for each of ``texts``."""
    lines = [
        (text_idx, *line)
        for text_idx, text in enumerate(texts)
        for line in _iter_candidate_lines(text)
    ]
    regex_findings = [[] for _ in texts]
    model_findings = [[] for _ in texts]
    for text_idx, offset, line in lines:
        for kind, (pattern, is_valid) in _PATTERNS.items():
            matches = (match for match in pattern.finditer(line) if is_valid(match[0]))
            regex_findings[text_idx] += (
                Finding(kind, offset + m.start(), offset + m.end()) for m in matches
            )
    for line_idx, start, end, label, score in _predict_entities(
        [line for *_, line in lines], model
    ):
        text_idx, offset, _ = lines[line_idx]
        model_findings[text_idx].append(
            Finding(KINDS[label], offset + start, offset + end, False, score)
        )
    return [
        sorted(
            merge_findings(*merge_args),
            key=lambda finding: (KINDS.index(finding.kind), finding.start, finding.end),
        )
        for merge_args in zip(texts, regex_findings, model_findings)
    ]


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) for lines with an anchor. Other lines cannot contain an entity."""
    offset = 0
    for line in text.split("\n") if has_anchor(text) else ():
        if has_anchor(line):
            yield offset, line
        offset += len(line) + 1


def _predict_entities(lines: Sequence[str], model: SemiCrf) -> Iterator[tuple]:
    """Yield (line index, start, end, label, score) for each entity in the best segmentation."""
    positions, all_scores = [], []
    for tokens in iter_token_blocks(lines):
        for first, length, features in tokens.candidates():
            scores = model.scores(features)
            is_viable = model.may_win(scores).any(axis=1)
            first, stop = first[is_viable], first[is_viable] + length
            char_spans = tokens.line[first], tokens.start[first], tokens.end[stop - 1]
            positions.append(
                np.column_stack(
                    [tokens.skipped + first, tokens.skipped + stop, *char_spans]
                )
            )
            all_scores.append(scores[is_viable])
    positions = np.vstack(positions)
    scores = np.vstack(all_scores)
    for segment, label in model.decode(positions[:, 0], positions[:, 1], scores):
        yield *positions[segment, 2:].tolist(), label, float(scores[segment, label])


def _build_lattice(
    lines: Sequence[str], gold_spans: Sequence[dict[tuple[int, int], int]]
) -> Lattice:
    (tokens,) = iter_token_blocks(lines, size=None)
    candidates = [
        (first, first + length, features)
        for first, length, features in tokens.candidates()
    ]
    first, stop, features = map(np.concatenate, zip(*candidates))
    line_indices = tokens.line[first]
    char_spans = zip(
        line_indices.tolist(),
        tokens.start[first].tolist(),
        tokens.end[stop - 1].tolist(),
    )
    gold_labels = np.array(
        [
            gold_spans[line_idx].get((start, end), -1)
            for line_idx, start, end in char_spans
        ],
        int,
    )
    return Lattice(
        line_indices,
        first - np.searchsorted(tokens.line, line_indices),
        stop - first,
        features,
        gold_labels,
    )
