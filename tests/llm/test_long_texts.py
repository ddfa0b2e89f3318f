"""Tests that processing long texts in blocks does not change the results."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from meterlake.llm import batches, chunking, language, simhash
from meterlake.llm.pii_features import iter_token_blocks
from tests.llm.corpus import LONG_TEXT, generate_text

KERNELS = {
    "fingerprint": lambda text: simhash._simhash(text.encode(), 3),
    "cuts": lambda text: chunking.find_chunk_boundaries(text.encode(), 16),
    "spectrum": lambda text: language._hash_ngrams(text, 4),
}


@pytest.mark.parametrize("kernel", KERNELS)
@pytest.mark.parametrize("size", [1, 7, 100])
def test_results_are_independent_of_block_size(monkeypatch, kernel, size):
    texts = [
        f"{generate_text(n, n, 'de')} ...  \n {generate_text(-n, n // 2, 'ru')}"
        for n in range(60)
    ]
    texts += ["", "one", f"two{' ' * 300}words"]
    expected = [KERNELS[kernel](text) for text in texts]
    for module in (batches, chunking, language):
        monkeypatch.setattr(module, "BLOCK_SIZE", size)
    assert all(map(np.array_equal, map(KERNELS[kernel], texts), expected))


@pytest.mark.parametrize("kernel", KERNELS)
def test_peak_memory_is_proportional_to_text_size(kernel):
    KERNELS[kernel]("builds the lookup tables")
    text = LONG_TEXT * 4
    tracemalloc.start()
    KERNELS[kernel](text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * len(text)


def test_candidate_features_are_independent_of_block_size():
    # The phone numbers are synthetic.
    lines = [f"{generate_text(n, n)} (212) 555-01{n:02}, {'1.' * n}" for n in range(40)]

    def collect_candidates(block_size):
        return sorted(
            (tokens.skipped + start, length, *row)
            for tokens in iter_token_blocks(lines, block_size)
            for starts, length, features in tokens.candidates()
            for start, row in zip(starts.tolist(), features.tolist())
        )

    assert collect_candidates(50) == collect_candidates(None)
