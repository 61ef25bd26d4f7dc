"""Count BPE tokens with a deterministic transducer instead of by tokenizing.

A text's leading tokens become final after a few characters of lookahead, so BPE can be modelled as a finite-state
machine: the state is the pending text, and each transition emits the number of tokens it finalizes. Texts are
split into fixed-length chunks, which run through the transducer as a vectorized batch. This gives each chunk a map
from entry state to exit state and token count, and a prefix scan composes the maps along each text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from featuretide.llm.batches import map_texts
from featuretide.llm.vocabularies import piece_scores
from featuretide.llm.words import prefix_sums

CHUNK_LENGTH = 256
# Number of preceding characters used to predict a chunk's entry state.
LOOK_BEHIND = 16
# Above this size a worker clears its transition cache and recompiles on demand, which bounds memory use.
MAX_TRANSITIONS = 1_000_000

START = 0
# Sentinel surrogate that never occurs in valid text. It pads a text's last chunk and flushes the pending tokens.
END = "\ud800"

_CHARACTER_BITS = 21
_COUNT_BITS = 16
_SLOT_BITS = 21
_PROBE_TEXT = "Tokenizers   disagree: unbelievable nonsenses, 12345 étés\n\U0001faa9\U0001faa9 ssssss"


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, UTF-8 `n_bytes`, and `n_tokens` exactly matching SentencePiece's `encode`.

    `model_path` must point to a BPE model with byte fallback. BOS and EOS tokens are not counted, and special token
    names are treated as plain text. Returns one row per input row, including duplicates. Null or empty texts count
    as 0, and long texts are never truncated. Output columns replace `keep` columns of the same name.
    """
    model = Path(model_path).read_bytes()
    if TokenCounter(model).count([_PROBE_TEXT])[0] != len(
        SentencePieceProcessor(model_proto=model).encode(_PROBE_TEXT)
    ):
        raise ValueError(f"{model_path} is not a BPE model with byte fallback")
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(model))

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), counter.value.count(texts.to_pylist())]

    return map_texts(docs, text_col, keep, "n_bytes long, n_tokens long", count_batch)


class CountingTransducer:
    """Deterministic BPE transducer. Transitions are compiled lazily because the full table would not fit in memory."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._extensible = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self.forget()

    def __len__(self) -> int:
        return len(self._transitions)

    def forget(self) -> None:
        """Clear all cached states and transitions."""
        self._unsettled = [""]
        self._states = {"": START}
        self._merged: dict[str, tuple[str, ...]] = {}
        # Maps (state, character) to (next state, tokens emitted), each packed into one integer.
        self._transitions: dict[int, int] = {}
        # Direct-mapped transition cache for vectorized lookups. On a hash collision, the newer entry evicts the older.
        self._slot_keys = np.full(2**_SLOT_BITS, -1, np.int64)
        self._slot_values = np.zeros(2**_SLOT_BITS, np.int64)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its entry state and return the exit states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for characters in np.ascontiguousarray(chunks.T):
            transitions = self._look_up(states << _CHARACTER_BITS | characters)
            states = transitions >> _COUNT_BITS
            token_counts += transitions & (2**_COUNT_BITS - 1)
        return states, token_counts

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        values = self._slot_values[slots]
        misses = np.flatnonzero(self._slot_keys[slots] != keys)
        if len(misses):
            cache = self._transitions
            values[misses] = [
                cache[key] if key in cache else self._compile(key)
                for key in keys[misses].tolist()
            ]
            self._slot_keys[slots[misses]] = keys[misses]
            stored = misses[self._slot_keys[slots[misses]] == keys[misses]]
            self._slot_values[slots[stored]] = values[stored]
        return values

    def _compile(self, key: int) -> int:
        state, code_point = divmod(key, 2**_CHARACTER_BITS)
        text = self._unsettled[state]
        if chr(code_point) == END:
            final_tokens = self._merge(text)
        else:
            # A token extending past the text must start at a suffix that is a prefix of some piece, and the tokens
            # before it depend only on the text up to that split. The common prefix across all such splits is final.
            text += chr(code_point)
            splits = (
                split
                for split in range(len(text) + 1)
                if text[split:] in self._extensible
            )
            final_tokens = commonprefix([self._merge(text[:split]) for split in splits])
        pending = text[sum(map(len, final_tokens)) :]
        if pending not in self._states:
            self._states[pending] = len(self._unsettled)
            self._unsettled.append(pending)
        token_count = sum(
            1 if token in self._scores else len(token.encode())
            for token in final_tokens
        )
        self._transitions[key] = self._states[pending] << _COUNT_BITS | token_count
        return self._transitions[key]

    def _merge(self, text: str) -> tuple[str, ...]:
        """Apply BPE to a short string by repeatedly merging the highest-scoring adjacent pair, leftmost on ties."""
        if text not in self._merged:
            tokens, scores = list(text), self._scores
            while pairs := [
                (-scores[a + b], i)
                for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
                if a + b in scores
            ]:
                _, i = min(pairs)
                tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            self._merged[text] = tuple(tokens)
        return self._merged[text]


class TokenCounter:
    """Batch token counter. It is serialized with the model bytes; each worker lazily builds its own transducer."""

    def __init__(self, model: bytes, chunk_length: int = CHUNK_LENGTH) -> None:
        self._model_bytes = model
        self._chunk_length = chunk_length

    def count(self, texts: list[str]) -> np.ndarray:
        if len(self._machine) > MAX_TRANSITIONS:
            self._machine.forget()
        length = self._chunk_length
        padded = [
            text + END * (length - len(text) % length)
            for text in map(self._model.normalize, texts)
        ]
        chunks = np.frombuffer(
            "".join(padded).encode("utf-32-le", "surrogatepass"), "<u4"
        ).reshape(-1, length)
        chunk_bounds = prefix_sums([len(text) // length for text in padded])
        next_runs, token_counts = self._state_maps(chunks, chunk_bounds)
        return compose_maps(next_runs, token_counts)[chunk_bounds[:-1]]

    def _state_maps(
        self, chunks: np.ndarray, chunk_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from every exit state of the previous chunk.

        Each run is one entry in a chunk's state map; run i starts chunk i from its predicted state. Returns each
        run's successor index (-1 at the end of a text) and token count.
        """
        is_text_start = np.zeros(len(chunks) + 1, bool)
        is_text_start[chunk_bounds] = True
        predicted, _ = self._machine.run(
            np.full(len(chunks), START), np.roll(chunks[:, -LOOK_BEHIND:], 1, axis=0)
        )
        runs = {entry: entry[0] for entry in enumerate(predicted.tolist())}
        next_runs, token_counts = [], []
        while len(next_runs) < len(runs):
            chunk_ids, states = np.array(list(runs)[len(next_runs) :]).T
            exit_states, counts = self._machine.run(states, chunks[chunk_ids])
            token_counts.append(counts)
            for entry in zip((chunk_ids + 1).tolist(), exit_states.tolist()):
                next_runs.append(
                    -1 if is_text_start[entry[0]] else runs.setdefault(entry, len(runs))
                )
        return np.array(next_runs), np.concatenate(token_counts)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_bytes)

    @cached_property
    def _machine(self) -> CountingTransducer:
        return CountingTransducer(piece_scores(self._model))


def compose_maps(following: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Sum token counts from each run to the end of its text. Pointer jumping doubles the chunks covered per step."""
    following = following.copy()
    token_counts = token_counts.copy()
    while len(active := np.flatnonzero(following >= 0)):
        token_counts[active] += token_counts[following[active]]
        following[active] = following[following[active]]
    return token_counts
