"""Word segmentation lattices over a fixed subword vocabulary, marginalized with the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from featuretide.llm.words import text_bytes

# Parallel arrays holding each arc's word index, source lattice node and piece id.
Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceTrie:
    """Array-backed byte trie of vocabulary pieces. Every single byte is also a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

        # Each node's children occupy a dedicated contiguous slot range, from its lowest next byte to its highest.
        parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[1:]])
        next_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(nodes), 255)
        max_byte = np.zeros(len(nodes), np.int64)
        np.minimum.at(min_byte, parents, next_bytes)
        np.maximum.at(max_byte, parents, next_bytes)
        widths = np.maximum(max_byte - min_byte + 1, 0)
        self._slot_of_zero = 256 + np.cumsum(widths) - widths - min_byte
        self._owner, self._child = np.full((2, 512 + widths.sum()), -1, np.int32)
        slots = self._slot_of_zero[parents] + next_bytes
        self._owner[slots], self._child[slots] = parents, np.arange(1, len(nodes))

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance one byte, returning the indices with a transition, their child nodes, and the piece ids (or -1)."""
        slots = self._slot_of_zero[nodes] + next_bytes
        matched_indices = np.flatnonzero(self._owner[slots] == nodes)
        children = self._child[slots[matched_indices]]
        return matched_indices, children, self._piece_at[children]


class Lattice:
    """Segmentation lattice for a batch of words, traversed one byte at a time and vectorized across words."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        self._trie = trie
        self._data, offsets = text_bytes(words)
        # Sort longest first, so that the words still active at any position form a prefix of the array.
        self._order = np.argsort(-np.diff(offsets), kind="stable")
        self._lengths, self._starts = (
            np.diff(offsets)[self._order],
            offsets[:-1][self._order],
        )
        max_length = self._lengths[0] if len(words) else 0
        self._alive = np.searchsorted(
            -self._lengths, -np.arange(max_length + 1), "right"
        )
        # The node after n bytes of the i-th longest word is `_layers[n] + i`.
        self._layers = np.append(0, np.cumsum(self._alive))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over its segmentations, under each column of `log_probs`."""
        result = np.empty((len(self._order), log_probs.shape[1]))
        result[self._order] = self._forward(log_probs, self._arcs())[self._last_nodes()]
        return result

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece in these words under one language's `log_probs`."""
        arcs = list(self._arcs())
        forward = self._forward(log_probs[:, None], arcs)[:, 0]
        node_counts = np.zeros(len(forward))
        piece_counts = np.zeros(len(log_probs))
        node_counts[self._last_nodes()] = word_counts[self._order]
        for length in range(len(arcs), 0, -1):
            for words, sources, pieces in arcs[length - 1]:
                targets = self._layers[length] + words
                arc_counts = node_counts[targets] * np.exp(
                    forward[sources] + log_probs[pieces] - forward[targets]
                )
                node_counts[sources] += arc_counts
                np.add.at(piece_counts, pieces, arc_counts)
        return piece_counts

    def _last_nodes(self) -> np.ndarray:
        return self._layers[self._lengths] + np.arange(len(self._lengths))

    def _forward(
        self, log_probs: np.ndarray, arcs: Iterator[list[Arcs]] | list[list[Arcs]]
    ) -> np.ndarray:
        forward = np.zeros((self._layers[-1], log_probs.shape[1]))
        for length, incoming_arcs in enumerate(arcs, 1):
            n_active = self._alive[length]
            # Scale the sums by the previous byte's forward probability to avoid underflow on long words.
            log_scale = forward[self._layers[length - 1] :][:n_active]
            total = np.zeros_like(log_scale)
            for words, sources, pieces in incoming_arcs:
                scores = (
                    forward.take(sources, axis=0)
                    + log_probs.take(pieces, axis=0)
                    - log_scale.take(words, axis=0)
                )
                total[slice(None) if len(words) == n_active else words] += np.exp(
                    scores
                )
            forward[self._layers[length] :][:n_active] = log_scale + np.log(total)
        return forward

    def _arcs(self) -> Iterator[list[Arcs]]:
        """Yield the arcs that end at each byte position."""
        cursors = []
        for position, n_active in enumerate(self._alive[1:]):
            next_bytes = self._data[self._starts[:n_active] + position]
            next_cursors, incoming_arcs = [], []
            for start, words, nodes in [
                *cursors,
                (position, np.arange(n_active), np.zeros(n_active, np.int32)),
            ]:
                words = words[: np.searchsorted(words, n_active)]
                matched_indices, nodes, pieces = self._trie.step(
                    nodes[: len(words)], next_bytes[words]
                )
                if len(matched_indices):
                    words = words[matched_indices]
                    is_terminal = pieces >= 0
                    next_cursors.append((start, words, nodes))
                    incoming_arcs.append(
                        (
                            words[is_terminal],
                            self._layers[start] + words[is_terminal],
                            pieces[is_terminal],
                        )
                    )
            cursors = next_cursors
            yield incoming_arcs
