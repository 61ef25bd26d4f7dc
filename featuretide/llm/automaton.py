"""An Aho-Corasick automaton (Aho and Corasick, 1975) over word IDs, stored in flat arrays.

Each state represents a pattern prefix and takes 16 bytes. A character-level automaton would need six times as many
states, and common libraries scan a state's arcs linearly, which does not scale to a word-level alphabet.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from featuretide.llm.words import prefix_sums

ROOT = 0
# Out-of-vocabulary ID for words that appear in no pattern. A match cannot span it.
UNKNOWN = -1

_WORD_BITS = 32
# Length of each lane (input chunk) in the vectorized scan, as a multiple of the maximum pattern length.
_PATTERNS_PER_LANE = 10


class WordAutomaton:
    """Matches the patterns `words[start : start + length]`. `final_states` holds their IDs; duplicates share an ID."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        # Each arc packs its source state and word ID into one integer. States are numbered breadth-first, so the
        # arcs are sorted and each arc's index is its destination state.
        self.final_states = np.full(len(starts), ROOT, np.int32)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            arcs, arc_indices = np.unique(
                _encode_arc_keys(
                    self.final_states[active], words[starts[active] + depth]
                ),
                return_inverse=True,
            )
            self.final_states[active] = sum(map(len, levels)) + arc_indices
            levels.append(arcs)
        self._level_bounds = prefix_sums([len(level) for level in levels])
        self._arcs = np.concatenate(levels)
        levels.clear()

        # Each state's failure link (longest proper suffix that is a state) and output link (longest pattern suffix).
        self._fallback = np.full(len(self._arcs), ROOT, np.int32)
        self._completed = np.full(len(self._arcs), ROOT, np.int32)
        self._completed[self.final_states] = self.final_states
        for level in (slice(*bounds) for bounds in pairwise(self._level_bounds[2:])):
            sources, last_words = np.divmod(self._arcs[level], 2**_WORD_BITS)
            self._fallback[level] = self._step(self._fallback[sources], last_words)
            outputs = self._completed[level]
            self._completed[level] = np.where(
                outputs != ROOT, outputs, self._completed[self._fallback[level]]
            )

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end word index and final state of every pattern match."""
        outputs = self._completed[self._states_after(words)]
        last_indices = [np.flatnonzero(outputs != ROOT)]
        states = [outputs[last_indices[0]]]
        while len(states[-1]):
            suffix_states = self._completed[self._fallback[states[-1]]]
            last_indices.append(last_indices[-1][suffix_states != ROOT])
            states.append(suffix_states[suffix_states != ROOT])
        ends = np.concatenate(last_indices) + 1
        states = np.concatenate(states)
        depths = np.searchsorted(self._level_bounds, states, "right") - 1
        return ends - depths, ends, states

    def _states_after(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word, vectorizing the scan across lanes. No state is deeper than the longest
        pattern, so overlapping the lanes by that length recovers each lane's initial state.
        """
        overlap = len(self._level_bounds) - 2
        lane_length = _PATTERNS_PER_LANE * max(overlap, 1)
        padded = np.pad(
            words,
            (overlap, lane_length - len(words) % lane_length),
            constant_values=UNKNOWN,
        )
        lanes = sliding_window_view(padded, overlap + lane_length)[::lane_length]
        states = [np.full(len(lanes), ROOT, np.int32)]
        for next_words in np.ascontiguousarray(lanes.T):
            states.append(self._step(states[-1], next_words))
        return np.column_stack(states[-lane_length:]).ravel()[: len(words)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until an arc matches or the root has none."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(words != UNKNOWN)
        states = states[pending]
        while len(pending):
            arc_keys = _encode_arc_keys(states, words[pending])
            arc_indices = np.searchsorted(self._arcs, arc_keys, "right") - 1
            found = self._arcs[arc_indices] == arc_keys
            next_states[pending[found]] = arc_indices[found]
            needs_fallback = ~found & (states != ROOT)
            pending = pending[needs_fallback]
            states = self._fallback[states[needs_fallback]]
        return next_states


def _encode_arc_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << _WORD_BITS | words
