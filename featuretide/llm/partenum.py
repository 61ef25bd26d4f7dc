"""Word shingling and PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for exact set-similarity joins.

Two sets with Jaccard similarity of at least t have similar sizes, so their Hamming distance is bounded by some k.
For each size band, the shingle hash space is split into partitions, and each partition into three parts. A signature
hashes a set's elements in two of a partition's three parts. One differing element changes two of a partition's
signatures, and a second is needed to change the third. With more than k / 2 partitions, at least one signature matches.

Using more partitions than this minimum has two benefits. A set only needs to emit its most populated signatures, just
enough that k differences cannot change them all; empty ones, which unrelated sets share, are omitted. It also emits a
few spare signatures, so the join can later drop that many of its most frequent ones, which come from boilerplate.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from featuretide.llm.words import Words, prefix_sums, splitmix64, window_hashes

PARTS = 3
# Both ratios are relative to a band's maximum Hamming distance.
SPARE_SIGNATURE_RATIO = 0.12
EXTRA_PARTITION_RATIO = 0.1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text shorter than `width` words has a single shingle, and a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    shingles = window_hashes(word_hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield window_hashes(word_hashes[start:end], max(end - start, 1))
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


@dataclass(frozen=True)
class Band:
    """Partitioning scheme for comparing a set with equal-sized or larger sets whose size falls in this band."""

    number: int
    largest_size: int
    spare: int
    part_starts: np.ndarray
    salts: np.ndarray


class PartEnum:
    """Signature generator. Two sets with similarity >= `threshold` share more than `spare` signatures in some band."""

    def __init__(self, threshold: Fraction) -> None:
        self._threshold = threshold
        # Bands are twice as wide as the size range a set can match, so only half of all sets need a second band.
        growth_factor = max(1 / threshold**2, Fraction(5, 4))
        self._largest_sizes = [1]
        while self._largest_sizes[-1] * threshold < 2**31:
            self._largest_sizes.append(
                math.floor((self._largest_sizes[-1] + 1) * growth_factor)
            )
        self._bands: dict[int, Band] = {}

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[Band, np.ndarray]]:
        """Yield the signatures of a sorted, non-empty shingle set for each band that could contain a match."""
        size = len(shingles)
        max_match_size = size * self._threshold.denominator // self._threshold.numerator
        hash_sums = prefix_sums(shingles)
        first_band, last_band = (
            bisect_left(self._largest_sizes, limit) for limit in (size, max_match_size)
        )
        for band in map(self._band, range(first_band, last_band + 1)):
            bounds = np.append(np.searchsorted(shingles, band.part_starts), size)
            hashes, counts = (
                _leave_one_out_sums(values[1:] - values[:-1])
                for values in (hash_sums[bounds], bounds)
            )
            # Order by descending shingle count, then position, so any two sets rank shared signatures the same way.
            sort_keys = (
                np.arange(counts.size).reshape(counts.shape) - counts * counts.size
            )
            # In that order, changing a partition's first and last signatures takes one more differing element each.
            cutoffs = np.concatenate([sort_keys.min(axis=0), sort_keys.max(axis=0)])
            max_distance = (
                self._most_differences(size + min(max_match_size, band.largest_size))
                + band.spare
            )
            yield band, (hashes + band.salts)[
                sort_keys <= np.partition(cutoffs, max_distance)[max_distance]
            ]

    def _most_differences(self, combined_size: int) -> int:
        numerator, denominator = self._threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _band(self, index: int) -> Band:
        if index not in self._bands:
            max_size = self._largest_sizes[index]
            max_distance = self._most_differences(2 * max_size)
            n_spare = math.ceil(SPARE_SIGNATURE_RATIO * max_distance)
            n_partitions = (
                math.ceil(
                    (max_distance + n_spare + 1) / 2 * (1 + EXTRA_PARTITION_RATIO)
                )
                + 2
            )
            part_ids = np.arange(n_partitions * PARTS, dtype=np.uint64)
            salts = splitmix64(part_ids + np.uint64(index + 1 << 48)).reshape(
                PARTS, n_partitions
            )
            self._bands[index] = Band(
                index,
                max_size,
                n_spare,
                part_ids * np.uint64(2**64 // len(part_ids)),
                salts,
            )
        return self._bands[index]


def _leave_one_out_sums(part_values: np.ndarray) -> np.ndarray:
    """Return a matrix with one column per partition, where row i is the partition's sum excluding part i."""
    parts = part_values.reshape(PARTS, -1)
    return parts.sum(axis=0) - parts
