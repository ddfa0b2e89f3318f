"""Probabilistic automata, inferred from examples by state merging (Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

# End-of-string marker appended to every input.
_END_SYMBOL = ""
# Assumed alphabet size, used to smooth the probability of symbols unseen in a state.
_ALPHABET_SIZE = 64


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with states indexed from 0.

    ``moves[state]`` maps each observed symbol to its next state and log2 probability.
    """

    moves: list[dict[str, tuple[int, float]]]
    visits: list[int]

    @cached_property
    def bits_per_symbol(self) -> float:
        """Return the average entropy of the training examples, in bits per symbol."""
        entropies = (
            -sum(2**log_prob * log_prob for _, log_prob in transitions.values())
            for transitions in self.moves
        )
        return sum(
            entropy * visits for entropy, visits in zip(entropies, self.visits)
        ) / sum(self.visits)

    def log_likelihood(self, text: str, smoothed: bool = False) -> float:
        """Return the log2 probability of ``text``.

        An unseen transition gives ``-inf`` unless ``smoothed`` is set, in which case it is assigned
        a small probability and leads to the most visited state.
        """
        state, total_log_prob = 0, 0.0
        for symbol in (*text, _END_SYMBOL):
            transition = self.moves[state].get(symbol)
            if transition is None:
                if not smoothed:
                    return -math.inf
                unseen_log_prob = -math.log2(_ALPHABET_SIZE + self.visits[state])
                transition = self.visits.index(max(self.visits)), unseen_log_prob
            state = transition[0]
            total_log_prob = total_log_prob + transition[1]
        return total_log_prob


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    following: dict[str, _State] = field(default_factory=dict)


def infer(
    examples: Iterable[str], significance: float = 0.01, depth: int = 256
) -> Automaton:
    """Build a prefix tree from ``examples`` and merge statistically compatible states.

    Uses red-blue state merging: the most visited blue (candidate) state is merged into the most
    likely red (retained) state whose suffix distribution does not differ from its own at the
    ``significance`` level. If there is none, the blue state is promoted to red.

    The tree is limited to ``depth`` symbols. The remaining symbols of longer examples are counted
    in the merged states to avoid allocating a state per symbol.
    """
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    example_counts = sorted(Counter(examples).items())
    root = _build_prefix_tree(example_counts, depth)
    red_states = {root: 0}
    while frontier := [
        (parent, symbol, state)
        for parent in red_states
        for symbol, state in parent.following.items()
        if state not in red_states
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
        ranked_targets = sorted(
            red_states, key=lambda target: -_log_likelihood(state, target)
        )
        merge_target = next(
            (
                target
                for target in ranked_targets
                if _are_compatible(target, state, hoeffding_factor)
            ),
            None,
        )
        if merge_target is None:
            red_states[state] = len(red_states)
        else:
            parent.following[symbol] = merge_target
            _merge_states(state, merge_target)
    for example, count in example_counts:
        if len(example) > depth:
            _count_suffix_symbols(root, example, count, depth)

    def build_transitions(state: _State) -> dict[str, tuple[int, float]]:
        return {
            symbol: (
                red_states.get(state.following.get(symbol), 0),
                math.log2(count / state.visits),
            )
            for symbol, count in state.counts.items()
        }

    return Automaton(
        [build_transitions(state) for state in red_states],
        [state.visits for state in red_states],
    )


def _build_prefix_tree(example_counts: Iterable[tuple[str, int]], depth: int) -> _State:
    root = _State()
    for example, count in example_counts:
        state = root
        for position, symbol in enumerate(chain(example, [_END_SYMBOL])):
            state.visits += count
            state.counts[symbol] = state.counts.get(symbol, 0) + count
            if symbol == _END_SYMBOL or position == depth:
                break
            state = state.following.setdefault(symbol, _State())
    return root


def _count_suffix_symbols(state: _State, example: str, count: int, depth: int) -> None:
    """Count the symbols of ``example`` past ``depth``. Missing transitions become self-loops."""
    for position, symbol in enumerate(chain(example, [_END_SYMBOL])):
        if position > depth:
            state.visits += count
            state.counts[symbol] = state.counts.get(symbol, 0) + count
        if symbol != _END_SYMBOL:
            state = state.following.setdefault(symbol, state)


def _log_likelihood(state: _State, target: _State) -> float:
    """Return the log likelihood of the symbols in ``state`` under ``target``'s distribution."""
    return sum(
        count
        * math.log(
            (target.counts.get(symbol, 0) + 1 / _ALPHABET_SIZE) / (target.visits + 1)
        )
        for symbol, count in state.counts.items()
    )


def _are_compatible(target: _State, state: _State, hoeffding_factor: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound.

    Compares the two states and, recursively, their successors on shared symbols.
    """
    stack = [(target, state)]
    while stack:
        left, right = stack.pop()
        bound = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        for symbol in left.counts | right.counts if bound < 1 else ():
            frequencies = [
                node.counts.get(symbol, 0) / node.visits for node in (left, right)
            ]
            if abs(frequencies[0] - frequencies[1]) > bound:
                return False
            if symbol in left.following and symbol in right.following:
                stack.append((left.following[symbol], right.following[symbol]))
    return True


def _merge_states(state: _State, target: _State) -> None:
    """Merge the counts of the subtree rooted at ``state`` into ``target`` and its successors."""
    stack = [(state, target)]
    while stack:
        state, target = stack.pop()
        target.visits += state.visits
        for symbol, count in state.counts.items():
            target.counts[symbol] = target.counts.get(symbol, 0) + count
        for symbol, child in state.following.items():
            if target.following.setdefault(symbol, child) is not child:
                stack.append((child, target.following[symbol]))
