"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A sequence is divided into labelled segments and single tokens outside any segment. A segment's
score is the sum of its feature weights for its label, plus a transition weight if it directly
follows another segment. Outside tokens score 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

# Finite substitute for log(0), so that subtracting it from itself does not produce NaN.
_LOG_ZERO = -1e9


class Lattice(NamedTuple):
    """Candidate segments for a batch of sequences. ``gold`` is a segment's true label, or -1."""

    sequence: np.ndarray
    first: np.ndarray
    length: np.ndarray
    features: np.ndarray
    gold: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF with ``weights[feature, label]`` and ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        lattices: Sequence[Lattice],
        num_labels: int,
        epochs: int,
        learning_rate: float = 0.5,
    ):
        """Maximize the likelihood of the gold segmentations with AdaGrad, one lattice per step."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, num_labels), "f4"),
            np.zeros((num_labels, num_labels)),
        )
        weight_grad_sq = np.ones_like(model.weights)
        transition_grad_sq = np.ones_like(model.transitions)
        for index in np.random.default_rng(0).permutation(len(lattices) * epochs):
            lattice = lattices[index % len(lattices)]
            segment_grad, transition_grad = model.marginals(lattice)
            gold_rows = np.flatnonzero(lattice.gold >= 0)
            segment_grad[gold_rows, lattice.gold[gold_rows]] -= 1
            seq_ids, starts, lengths, _, gold = (
                column[gold_rows] for column in lattice
            )
            adjacent = (seq_ids[:, None] == seq_ids) & (
                (starts + lengths)[:, None] == starts
            )
            np.subtract.at(
                transition_grad,
                tuple(gold[indices] for indices in np.nonzero(adjacent)),
                1,
            )

            active_rows = np.flatnonzero(abs(segment_grad).max(axis=1) > 1e-5)
            feature_ids, inverse = np.unique(
                lattice.features[active_rows], return_inverse=True
            )
            weight_grad = np.zeros((len(feature_ids), num_labels))
            np.add.at(weight_grad, inverse, segment_grad[active_rows, None])
            weight_grad_sq[feature_ids] += weight_grad**2
            model.weights[feature_ids] -= (
                learning_rate * weight_grad / np.sqrt(weight_grad_sq[feature_ids])
            )
            transition_grad_sq += transition_grad**2
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_grad_sq)
            )
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the per-label scores of each segment, given as a row of feature indices."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def may_win(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of scores that could be on an optimal path given best-case transitions."""
        return scores + 2 * self.transitions.max(initial=0) > 0

    def marginals(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment-label marginals and expected transition counts by forward-backward."""
        seq_ids, starts, lengths, features, _ = lattice
        batch_size = seq_ids.max() + 1
        seq_len = (starts + lengths).max()
        max_span = lengths.max()
        outside = len(self.transitions)
        scores = self.scores(features)
        transitions = np.pad(self.transitions, (0, 1))
        # Segment scores indexed by start or end position, then by length.
        by_start, by_end = np.full(
            (2, seq_len + 1, max_span, batch_size, outside + 1), _LOG_ZERO
        )
        for table, positions in ((by_start, starts), (by_end, starts + lengths)):
            table[:, 0, :, outside] = 0
            table[positions, lengths - 1, seq_ids, :outside] = scores

        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, seq_len + max_span, batch_size, outside + 1), _LOG_ZERO
        )
        alpha_end[0, :, outside] = beta_end[seq_len] = 0
        for pos in range(seq_len):
            alpha_start[pos] = _log_sum_exp(
                alpha_end[pos].T[:, :, None] + transitions[:, None]
            )
            alpha_end[pos + 1] = _log_sum_exp(
                alpha_start[pos::-1][:max_span] + by_end[pos + 1, : pos + 1]
            )
        for pos in reversed(range(seq_len)):
            beta_start[pos] = _log_sum_exp(
                by_start[pos] + beta_end[pos + 1 : pos + 1 + max_span]
            )
            beta_end[pos] = _log_sum_exp(
                beta_start[pos].T[:, :, None] + transitions.T[:, None]
            )

        log_z = beta_end[0, :, outside]
        log_context = (
            alpha_start[starts, seq_ids]
            + beta_end[starts + lengths, seq_ids]
            - log_z[seq_ids, None]
        )
        log_pairwise = (
            alpha_end[..., None]
            + transitions
            + beta_start[:, :, None, :]
            - log_z[:, None, None]
        )
        return (
            np.exp(log_context[:, :outside] + scores),
            np.exp(log_pairwise).sum((0, 1))[:outside, :outside],
        )

    def decode(
        self, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
    ) -> list[tuple]:
        """Return the (segment, label) pairs of the best segmentation in order, using Viterbi."""
        by_score = itemgetter(0)
        segments, labels = np.nonzero(self.may_win(scores))
        # Each path is a tuple of (score, last segment, last label, backpointer).
        best_nonadjacent = (0.0, None, None, None)
        paths_by_end = {}
        for start, segment, label in sorted(
            zip(starts[segments].tolist(), segments, labels)
        ):
            for end in [end for end in paths_by_end if end < start]:
                best_nonadjacent = max(
                    best_nonadjacent, *paths_by_end.pop(end), key=by_score
                )
            adjacent = [
                (path[0] + self.transitions[path[2], label], path)
                for path in paths_by_end.get(start, ())
            ]
            score, backpointer = max(
                [(best_nonadjacent[0], best_nonadjacent), *adjacent], key=by_score
            )
            path = score + float(scores[segment, label]), segment, label, backpointer
            paths_by_end.setdefault(ends[segment], []).append(path)

        path = max(
            [
                best_nonadjacent,
                *(path for paths in paths_by_end.values() for path in paths),
            ],
            key=by_score,
        )
        decoded = []
        while path[3]:
            decoded.append(path[1:3])
            path = path[3]
        return decoded[::-1]


def _log_sum_exp(log_values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the first axis."""
    max_log = log_values.max(axis=0)
    return max_log + np.log(np.exp(np.maximum(log_values - max_log, -100)).sum(axis=0))
