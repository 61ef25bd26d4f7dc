"""Deterministic weighted transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by a start state and a transition function from (state, symbol) to an arc."""

    start: Hashable
    arc: Callable[[Hashable, str], Arc]

    def then(self, second: Transducer) -> Transducer:
        """Return the composed transducer over state pairs, which feeds this transducer's output into `second`."""

        def composed_arc(state: tuple, symbol: str) -> Arc:
            first_state, intermediate, first_weight = self.arc(state[0], symbol)
            second_state, output, second_weight = second.arc(state[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, second.start), composed_arc)

    def table(self, alphabet: Iterable[str]) -> list[list[tuple[int, str, float]]]:
        """Build the transition table for all reachable states.

        The table is indexed by state id and position in `alphabet`. The start state has id 0.
        """
        alphabet = list(alphabet)
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            rows.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in arcs
                ]
            )
        return rows
