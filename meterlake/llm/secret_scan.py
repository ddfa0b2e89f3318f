"""Detect and redact credentials using fixed regex patterns and formats inferred from examples.

Each labelled format is modelled as a probabilistic automaton, with another as a background model of
ordinary text. Every long token is a candidate, and is classified as a secret if its likelihood is
much higher under some format than under the background model.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, min_by, pmod, xxhash64

from meterlake.llm.automata import Automaton, infer
from meterlake.llm.batches import decode_utf8, make_text_udf
from meterlake.llm.findings import Finding, merge_findings, redact_column, with_findings

KINDS = ("assign", "access", "hex")
EXAMPLE_SCHEMA = "kind string, format string, value string"
# The kind assigned to negative (non-credential) examples.
ORDINARY = "ordinary"
MAX_FORMATS = 200

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_STANDALONE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

# Candidates have at least 16 characters: a whole token stripped of surrounding dots, either side
# of an equals sign within it, or a segment of a path or dotted name.
_LONG_TOKEN_PATTERN = re.compile(
    r"[A-Za-z0-9+/_.=-](?<![A-Za-z0-9+/_.=-].)[A-Za-z0-9+/_.=-]{15,}"
)
_CANDIDATE_PATTERNS = (
    re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-](?:=+(?![^.]))?"),
    re.compile(r"[A-Za-z0-9_-]{16,}"),
)
_PLAIN_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Exponent of the power-law decay in likelihood for lengths beyond a format's longest example.
_LENGTH_DECAY = 2


@dataclass(frozen=True)
class SecretFormat:
    """A credential format: its ``kind``, automaton and range of example lengths."""

    kind: str
    automaton: Automaton
    lengths: range

    def log_likelihood(self, candidate: str) -> float:
        """Return the log2 likelihood of ``candidate``, with a finite penalty for unseen lengths.

        Short candidates are penalized per missing character; otherwise a known prefix alone would
        flag a placeholder as a secret. Long candidates get only a small penalty, because the
        automaton already scores every extra character.
        """
        missing = max(0, self.lengths[0] - len(candidate))
        excess = max(0, len(candidate) - self.lengths[-1])
        penalty = missing * self.automaton.bits_per_symbol + _LENGTH_DECAY * math.log2(
            1 + excess
        )
        return self.automaton.log_likelihood(candidate) - penalty


@dataclass(frozen=True)
class SecretModel:
    """A likelihood-ratio classifier of secrets against ordinary text.

    A candidate is a secret if the ratio for some format is at least ``2 ** min_bits``.
    """

    formats: tuple[SecretFormat, ...]
    ordinary: Automaton
    min_bits: float

    def judge(self, candidate: str) -> tuple[str, float] | None:
        """Return the most likely format's kind and log2 odds, or None if below ``min_bits``."""
        scores = [(fmt.log_likelihood(candidate), fmt.kind) for fmt in self.formats]
        if not scores or max(scores)[0] == float("-inf"):
            return None
        best_score, kind = max(scores)
        log_odds = best_score - self.ordinary.log_likelihood(candidate, smoothed=True)
        return (kind, log_odds) if log_odds >= self.min_bits else None


def extract_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract training examples: regex matches as positives and long plain words as negatives."""
    extract_udf = make_text_udf(
        _extract_text_examples, f"array<struct<{EXAMPLE_SCHEMA}>>"
    )
    return docs.select(inline(extract_udf(col(text_col))))


def fit(
    examples: DataFrame,
    per_format: int = 300,
    tree_depth: int = 256,
    min_examples: int = 20,
    min_bits: float = 20.0,
) -> SecretModel:
    """Infer automata for up to ``MAX_FORMATS`` formats from rows matching ``EXAMPLE_SCHEMA``.

    Up to ``per_format`` distinct values of any length are sampled by hash from each format, and
    formats with fewer than ``min_examples`` are skipped. The first ``tree_depth`` characters of a
    value determine the states, while all characters contribute to the probabilities. All
    ``ORDINARY`` formats share one automaton. Rows containing nulls are ignored, and empty input
    yields a model that detects nothing beyond the regex matches.
    """
    value_hash = xxhash64("value")
    sample = (
        examples.select("kind", "format", "value")
        .dropna()
        .groupBy("kind", "format", pmod(value_hash, lit(per_format)))
        .agg(min_by("value", value_hash))
    )
    by_format = defaultdict(list)
    for kind, format_name, _, value in sample.limit(
        MAX_FORMATS * per_format + 1
    ).collect():
        by_format[kind, format_name].append(value)
    if len(by_format) > MAX_FORMATS:
        raise ValueError(f"The examples name more than {MAX_FORMATS} formats")

    infer_automaton = partial(infer, depth=tree_depth)
    formats = tuple(
        SecretFormat(
            kind,
            infer_automaton(values),
            range(min(map(len, values)), max(map(len, values)) + 1),
        )
        for (kind, _), values in sorted(by_format.items())
        if kind != ORDINARY and len(values) >= min_examples
    )
    negatives = [
        value
        for (kind, _), values in by_format.items()
        if kind == ORDINARY
        for value in values
    ]
    return SecretModel(formats, infer_automaton(negatives), min_bits)


def find(docs: DataFrame, model: SecretModel, text_col: str = "text") -> DataFrame:
    """Add or replace the ``secrets`` column, preserving all rows, including duplicates.

    The column holds the findings for the full, untruncated text, sorted by start offset and then
    kind. Null or empty text has no findings. Every regex match is included, assignment spans cover
    the key name, and spans of different kinds may overlap. Ties between formats resolve to the
    alphabetically last kind. Empty input returns an empty DataFrame.
    """
    return with_findings(
        docs, "secrets", partial(map, partial(scan, model=model)), text_col
    )


def redact(docs: DataFrame, model: SecretModel, text_col: str = "text") -> DataFrame:
    """Replace spans detected by ``find`` with placeholders like ``[ACCESS]``, preserving nulls."""
    scanner = partial(map, partial(scan, model=model))
    return docs.withColumn(text_col, redact_column(col(text_col), scanner))


def scan(text: str, model: SecretModel) -> list[Finding]:
    """Return the merged regex and model findings for a single text."""
    regex_findings = [
        Finding("assign", *match.span()) for match in _find_assignments(text)
    ]
    model_findings = []
    for token in _LONG_TOKEN_PATTERN.finditer(text):
        for kind, pattern in _STANDALONE_PATTERNS.items():
            regex_findings += (
                Finding(kind, *m.span()) for m in pattern.finditer(text, *token.span())
            )
        model_findings += _classify_candidates(token, model)
    kind_rank = {kind: index for index, kind in enumerate(KINDS)}
    findings = merge_findings(text, regex_findings, model_findings)
    return sorted(
        findings, key=lambda f: (f.start, kind_rank.get(f.kind, len(kind_rank)), f.end)
    )


def _find_assignments(text: str) -> Iterator[re.Match]:
    matches = _ASSIGNMENT_PATTERN.finditer(text) if ":" in text or "=" in text else ()
    return (match for match in matches if len(match[2]) >= _MIN_ASSIGNED_LENGTH)


def _classify_candidates(
    token: re.Match, model: SecretModel, depth: int = 0
) -> Iterator[Finding]:
    """Yield the secrets in ``token``, recursing into the segments of rejected candidates."""
    for candidate in _CANDIDATE_PATTERNS[depth].finditer(token.string, *token.span()):
        if prediction := model.judge(candidate[0]):
            yield Finding(prediction[0], *candidate.span(), False, prediction[1])
        elif depth + 1 < len(_CANDIDATE_PATTERNS):
            yield from _classify_candidates(candidate, model, depth + 1)


def _extract_text_examples(encoded: bytes) -> list[tuple[str, str, str]]:
    text = decode_utf8(encoded)
    values = [("assign", match[2].strip(".")) for match in _find_assignments(text)]
    for token in _LONG_TOKEN_PATTERN.findall(text):
        values += (
            (kind, value)
            for kind, pattern in _STANDALONE_PATTERNS.items()
            for value in pattern.findall(token)
        )
        values.append((ORDINARY, token.strip(".")))
    return [
        (kind, "seen in the corpus", value)
        for kind, value in values
        if _LONG_TOKEN_PATTERN.match(value)
        and bool(_PLAIN_WORD_PATTERN.fullmatch(value)) == (kind == ORDINARY)
    ]
