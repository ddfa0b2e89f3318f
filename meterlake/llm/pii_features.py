"""Candidate generation and segment-level feature extraction for PII detection."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np

from meterlake.llm.semi_crf import FEATURE_BITS

# Maximum entity length in tokens. Entities never cross line boundaries.
MAX_ENTITY_TOKENS = 20
# Number of context tokens that features use on each side of a candidate.
_CONTEXT_TOKENS = 3

# Every entity contains an anchor: a digit, an at sign or a spelled-out dot.
_ANCHOR = re.compile(r"[0-9@]")
_SPELLED_ANCHORS = ("dot", "(at)", "[at]")
_TOKEN = re.compile(r"[^\W_]+|\S")
_HEX_GROUP = re.compile(r"[0-9a-f]{1,4}")

# Each token class is one bit of a bitmask. Each separator has its own class.
_SEPARATORS = ("at", "dot", *"@.-:([+/,_")
_TOKEN_CLASSES = ("number", "word", "mixed", "other", *_SEPARATORS)

# ``word`` and ``shape`` are hashes. A token's contribution to the Luhn checksum depends on whether
# an even or odd number of digits follows it.
_TOKEN_FIELDS = "line start end word shape class digits even_luhn odd_luhn is_alnum"
_TOKEN_DTYPE = np.dtype([(name, "i8") for name in _TOKEN_FIELDS.split()])

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


def has_anchor(text: str) -> bool:
    """Return whether ``text`` contains an anchor, which every candidate requires."""
    lowered = text.lower()
    return any(word in lowered for word in _SPELLED_ANCHORS) or bool(
        _ANCHOR.search(text)
    )


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))


def iter_token_blocks(
    lines: Sequence[str], size: int | None = 1 << 15
) -> Iterator[Tokens]:
    """Tokenize ``lines`` into blocks of about ``size`` tokens, or one block if ``size`` is None.

    Blocks overlap just enough that every candidate gets the same features as in a single block.
    """
    rows = (
        (line_idx, *match.span(), *_extract_token_features(match[0]))
        for line_idx, line in enumerate(lines)
        for match in _TOKEN.finditer(line)
    )
    block = np.fromiter(islice(rows, size), _TOKEN_DTYPE)
    token_offset = 0
    range_start = 0
    while len(next_block := np.fromiter(islice(rows, size), _TOKEN_DTYPE)):
        lookahead = next_block[: MAX_ENTITY_TOKENS + _CONTEXT_TOKENS]
        yield Tokens(
            np.concatenate([block, lookahead]),
            token_offset,
            range(range_start, len(block)),
        )
        token_offset = token_offset + len(block) - _CONTEXT_TOKENS
        range_start = _CONTEXT_TOKENS
        block = np.concatenate([block[-_CONTEXT_TOKENS:], next_block])
    yield Tokens(block, token_offset, range(range_start, len(block)))


class Tokens:
    """A block of tokens, each with a ``line`` index and ``start`` and ``end`` offsets in that line.

    ``skipped`` is the number of tokens before the block. Candidates begin within ``start_range``.
    """

    def __init__(self, rows: np.ndarray, skipped: int, start_range: range):
        self.skipped, self._own = skipped, start_range
        self._of = {name: rows[name].copy() for name in _TOKEN_DTYPE.names}
        self.line, self.start, self.end = (
            self._of["line"],
            self._of["start"],
            self._of["end"],
        )
        # Whitespace before each token: none (0), one space (1), or a wider gap as in a table (2).
        self._gap = (self.start - self._beside(self.end, -1)).clip(max=2)
        self._before, self._after = self._surroundings(-1), self._surroundings(1)

    def candidates(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (first token indices, length, features) for the candidates of each length.

        A candidate contains an anchor, starts with an alphanumeric token, plus sign or parenthesis,
        and ends with an alphanumeric token.
        """
        classes = self._of["class"]
        is_alnum = self._of["is_alnum"] > 0
        is_bracketed_at = _has_any_class(classes, "at") & _has_any_class(
            self._beside(classes, -1, 0), "(", "["
        )
        is_anchor = (
            (self._of["digits"] > 0)
            | _has_any_class(classes, "@", "dot")
            | is_bracketed_at
        )
        anchor_prefix_sum = np.append(0, is_anchor.cumsum())

        starts = np.arange(self._own.start, self._own.stop)
        starts = starts[(is_alnum | _has_any_class(classes, "+", "("))[starts]]
        line_ends = np.searchsorted(self.line, self.line[starts], side="right")
        for length in range(1, MAX_ENTITY_TOKENS + 1):
            first = starts[starts + length <= line_ends]
            contains_anchor = (
                anchor_prefix_sum[first + length] > anchor_prefix_sum[first]
            )
            first = first[contains_anchor & is_alnum[first + length - 1]]
            yield first, length, self._features(first + np.arange(length)[:, None])

    def _features(self, spans: np.ndarray) -> np.ndarray:
        """Return a row of hashed feature indices for each candidate (a column of ``spans``)."""
        first = spans[0]
        last = spans[-1]
        gaps = self._gap[spans[1:]]
        words, shapes, classes, digits = (
            self._of[name][spans] for name in ("word", "shape", "class", "digits")
        )
        shape_hash = _hash_features(*shapes, *gaps)
        punctuation_hash = _hash_features(
            *np.where(_has_any_class(classes, "other", *_SEPARATORS), words, 0),
            *(gaps > 0),
        )
        class_mask = np.bitwise_or.reduce(classes)
        has_wide_gap = (gaps > 1).any(axis=0)
        is_word = _has_any_class(classes, "word", "mixed")
        is_prose = (is_word[:-1] & is_word[1:]).any(axis=0)
        class_hash = _hash_features(class_mask, has_wide_gap, is_prose)

        has_letters = _has_any_class(class_mask, "word", "mixed", "at", "dot")
        digit_count = np.where(has_letters, -1, digits.sum(axis=0).clip(max=20))
        digits_after = digits.sum(axis=0) - digits.cumsum(axis=0)
        luhn_terms = np.where(
            digits_after % 2, self._of["odd_luhn"][spans], self._of["even_luhn"][spans]
        )
        is_card_like = (
            (luhn_terms.sum(axis=0) % 10 == 0)
            & (digit_count >= 13)
            & (digit_count <= 19)
        )

        context_before, word_before, second_word_before = self._before[:, first]
        context_after, word_after, _ = self._after[:, last]
        templates = {
            "letters": (has_letters,),
            "shape": (shape_hash,),
            "shape and check sum": (shape_hash, is_card_like),
            "punctuation": (punctuation_hash,),
            "classes": (class_hash,),
            "like prose": (is_prose,),
            "like a list": (has_wide_gap | _has_any_class(class_mask, ",", "other"),),
            "address marks": (
                is_prose,
                *(_has_any_class(class_mask, sep) for sep in ("@", "at", "dot", ":")),
            ),
            "classes and spaces": (class_hash, (gaps > 0).sum(axis=0).clip(max=8)),
            "classes and length": (class_hash, last - first),
            "rough digits": (digit_count // 7,),
            "digits": (digit_count,),
            "digits and classes": (digit_count, class_hash),
            "check sum": (digit_count >= 13, is_card_like),
            "digits and check sum": (digit_count, is_card_like),
            "first shape": (shapes[0], has_letters),
            "last shape": (shapes[-1], has_letters),
            "last word": (np.where(digits[-1], 0, words[-1]),),
            "before": (context_before,),
            "after": (context_after,),
            "before and classes": (context_before, class_hash),
            "after and classes": (context_after, class_hash),
            "word before": (word_before, has_letters),
            "second word before": (second_word_before, has_letters),
            "word after": (word_after, has_letters),
        }
        hashes = [
            _hash_features(*values, seed=crc32(name.encode()))
            for name, values in templates.items()
        ]
        return (np.array(hashes).view("u8") >> (64 - FEATURE_BITS)).astype("i4").T

    def _surroundings(self, direction: int) -> np.ndarray:
        """Return each token's context features in ``direction`` (-1 for left, 1 for right).

        These are a hash of the next two tokens' classes and spacing, and the two nearest words.
        """
        is_adjacent = (self._gap if direction < 0 else self._beside(self._gap, 1)) == 0
        near_class, far_class = (
            self._beside(self._of["class"], distance * direction) for distance in (1, 2)
        )
        context_hash = _hash_features(
            is_adjacent,
            near_class,
            far_class * self._beside(is_adjacent, direction, False),
        )
        words = [
            self._beside(self._of["word"], distance * direction)
            for distance in (1, 2, 3)
        ]
        neighbor_is_alnum = self._beside(self._of["is_alnum"], direction, True)
        return np.array(
            [
                context_hash,
                np.where(neighbor_is_alnum, *words[:2]),
                np.where(neighbor_is_alnum, *words[1:]),
            ]
        )

    def _beside(
        self, values: np.ndarray, offset: int, fill_value: int = -1
    ) -> np.ndarray:
        """Return the value at ``offset`` from each token, or ``fill_value`` outside its line."""
        indices = np.arange(len(values)) + offset
        clipped = indices.clip(0, len(values) - 1)
        return np.where(
            (clipped == indices) & (self.line[clipped] == self.line),
            values[clipped],
            fill_value,
        )


def _class_bitmask(*names: str) -> int:
    return sum(1 << _TOKEN_CLASSES.index(name) for name in names)


def _has_any_class(classes: np.ndarray, *names: str) -> np.ndarray:
    return (classes & _class_bitmask(*names)) > 0


def _hash_features(*columns: np.ndarray, seed: int = 1) -> np.ndarray:
    hashes = seed
    for column in columns:
        hashes = ((hashes ^ (hashes >> 29)) + column) * _HASH_MULTIPLIER
    return hashes


@lru_cache(maxsize=1 << 15)
def _extract_token_features(token: str) -> tuple[int, ...]:
    """Compute a token's ``_TOKEN_DTYPE`` fields from ``word`` onward."""
    word = token.lower()
    digits = re.sub(r"[^0-9]", "", token)
    if word in _SEPARATORS:
        token_class = shape = word
    elif digits == token:
        exceeds_octet = len(token) == 3 and token > "255"
        token_class = "number"
        shape = f"{min(len(token), 20)} digits {exceeds_octet}"
    elif token.isalnum():
        token_class = "mixed" if digits else "word"
        shape = "hex" if _HEX_GROUP.fullmatch(word) else token_class
    else:
        token_class = {")": "(", "]": "["}.get(token, "other")
        shape = token
    hashes = crc32(word.encode()), crc32(shape.encode())
    luhn_sums = luhn_sum(digits), luhn_sum(digits + "0")
    return (
        *hashes,
        _class_bitmask(token_class),
        len(digits),
        *luhn_sums,
        token.isalnum(),
    )
