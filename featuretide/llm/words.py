"""Vectorized word tokenization of text batches, using flat arrays to avoid per-word Python loops."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa


class ByteSet:
    """A lookup table of the bytes that match a single-character regex."""

    def __init__(self, pattern: bytes) -> None:
        self._table = bytes(
            re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
        )

    def mask(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), bool)

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the matching bytes between each pair of consecutive bounds."""
        return np.diff(np.searchsorted(np.flatnonzero(self.mask(data)), bounds))


NOT_SPACE = ByteSet(rb"[^\x20\x09-\x0D]")
# UTF-8 continuation bytes: all but the first byte of a character.
CONTINUATION = ByteSet(rb"[\x80-\xBF]")


class Words:
    """The words of each text, defined as maximal runs of `letters`. Each byte in `marks` is a separate word.

    `starts` and `ends` are offsets into `data`, the concatenated bytes of all texts. Text i spans the words from
    `bounds[i]` up to `bounds[i + 1]`, and the bytes from `text_bounds[i]` up to `text_bounds[i + 1]`.
    """

    def __init__(
        self,
        texts: pa.Array,
        letters: ByteSet = NOT_SPACE,
        marks: ByteSet | None = None,
    ) -> None:
        self.data, self.text_bounds = text_bytes(texts)
        in_word = letters.mask(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.text_bounds] = False
        if marks:
            in_word = in_word | marks.mask(self.data)
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        with_gaps = slice_strings(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the strings between consecutive bounds. Bounds must fall on character boundaries."""
    offsets = pa.py_buffer(bounds.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, offsets, pa.py_buffer(data)
    )


def code_point_offsets(
    texts: pa.Array, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte `offsets` in the concatenated texts to code point offsets within the texts indexed by `rows`."""
    if not offsets.size:
        return offsets
    data, bounds = text_bytes(texts)
    skipped = np.flatnonzero(CONTINUATION.mask(data))
    return (
        offsets
        - bounds[rows]
        - (np.searchsorted(skipped, offsets) - np.searchsorted(skipped, bounds[rows]))
    )


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, where consecutive bounds delimit a segment."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums followed by the total. This converts lengths to bounds."""
    totals = np.cumsum(values)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive bounds."""
    return np.diff(prefix_sums(values)[bounds])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values."""
    values = values.astype(np.uint64, copy=False)
    hashes = np.full(max(len(values) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + values[offset : offset + len(hashes)])
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64's bijective mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lists_by_row(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group flat `fields` into one list of structs per row. The fields must be sorted by `rows`."""
    bounds = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
