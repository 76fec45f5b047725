"""Learn a probabilistic automaton from example strings.

Uses ALERGIA (Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a
State Merging Method", 1994): build a prefix tree from the examples, then merge states whose
suffix distributions do not differ significantly.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

END = -1
_CLASSES = [
    chars.encode()
    for chars in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
]
# A state with at least this many distinct symbols is a variable part of the format, so it also
# accepts unseen symbols from the same character classes.
_MIN_DISTINCT_SYMBOLS = 8


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    targets: dict[int, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Sequence[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.targets.get(symbol) or state.targets.setdefault(
                symbol, _State()
            )
        state.counts[END] += 1
    return root


def _are_compatible(merge_target: _State, subtree: _State, significance: float) -> bool:
    """Check that next-symbol frequencies agree within the Hoeffding bound for both states and their successors."""
    stack = [(merge_target, subtree)]
    while stack:
        left, right = stack.pop()
        n_left, n_right = left.counts.total(), right.counts.total()
        bound = math.sqrt(math.log(2 / significance) / 2) * (
            n_left**-0.5 + n_right**-0.5
        )
        if any(
            abs(left.counts[s] / n_left - right.counts[s] / n_right) > bound
            for s in {*left.counts, *right.counts}
        ):
            return False
        if n_right > 1:
            stack += [
                (left.targets[s], state)
                for s, state in right.targets.items()
                if s in left.targets
            ]
    return True


def _merge_subtree(merge_target: _State, subtree: _State) -> None:
    stack = [(merge_target, subtree)]
    while stack:
        left, right = stack.pop()
        left.counts.update(right.counts)
        for symbol, state in right.targets.items():
            if left.targets.setdefault(symbol, state) is not state:
                stack.append((left.targets[symbol], state))


def _score_merge(merge_target: _State, subtree: _State) -> float:
    """Return the smoothed log-likelihood of `subtree`'s next symbols under `merge_target`'s distribution."""
    total = merge_target.counts.total() + 1
    return sum(
        count * math.log((merge_target.counts[s] + 1 / 64) / total)
        for s, count in subtree.counts.items()
    )


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Repeatedly merge the most visited frontier state into its best compatible state, or retain it if none exists."""
    states = {root: None}
    while frontier := [
        (parent, symbol, child)
        for parent in states
        for symbol, child in parent.targets.items()
        if child not in states
    ]:
        parent, symbol, child = max(
            frontier, key=lambda transition: transition[0].counts[transition[1]]
        )
        candidates = sorted(states, key=lambda state: -_score_merge(state, child))
        if merge_target := next(
            (
                state
                for state in candidates
                if _are_compatible(state, child, significance)
            ),
            None,
        ):
            parent.targets[symbol] = merge_target
            _merge_subtree(merge_target, child)
        else:
            states[child] = None
    return list(states)


def _smooth(state: _State) -> None:
    if len(state.targets) < _MIN_DISTINCT_SYMBOLS:
        return
    for char_class in _CLASSES:
        if seen := [symbol for symbol in char_class if symbol in state.targets]:
            default_target = state.targets[max(seen, key=state.counts.get)]
            for symbol in set(char_class).difference(seen):
                state.counts[symbol], state.targets[symbol] = (
                    1 / _MIN_DISTINCT_SYMBOLS,
                    default_target,
                )


@dataclass(frozen=True)
class Automaton:
    """Per-state transition tables of symbol -> (next state, cost in bits). State 0 is the start; `END` accepts."""

    states: list[dict[int, tuple[int, float]]]

    @classmethod
    def learn(
        cls, examples: Sequence[bytes], significance: float = 0.01
    ) -> "Automaton":
        """Learn an automaton from at least one example. The result is independent of example order."""
        states = _merge_states(_build_prefix_tree(sorted(examples)), significance)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = []
        for state in states:
            _smooth(state)
            costs = {
                symbol: math.log2(state.counts.total() / count)
                for symbol, count in state.counts.items()
            }
            transitions.append(
                {
                    s: (state_ids.get(state.targets.get(s), 0), bits)
                    for s, bits in costs.items()
                }
            )
        return cls(transitions)

    def cost(self, candidate: bytes, max_cost: float = math.inf) -> float:
        """Return the negative log2 probability of `candidate`, or infinity if it exceeds `max_cost`."""
        state, total_cost = 0, 0.0
        for symbol in (*candidate, END):
            state, bits = self.states[state].get(symbol, (0, math.inf))
            total_cost += bits
            if total_cost > max_cost:
                return math.inf
        return total_cost
