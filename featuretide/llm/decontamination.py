"""Detect benchmark contamination in a corpus, scanning each text once per Aho-Corasick automaton."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.llm.automaton import UNKNOWN, WordAutomaton
from featuretide.llm.batches import map_texts, named, whole_text
from featuretide.llm.words import (
    ByteSet,
    Words,
    code_point_offsets,
    lists_by_row,
    segment_ids,
    prefix_sums,
)
from featuretide.workspace import materialize

# After lowercasing, words consist of digits, a-z and any non-ASCII characters.
WORD_BYTES = ByteSet(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
FIELDS = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS}"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    min_hit_percent: int = 5,
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    automaton_bytes: int = 8 * 1024**2,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark item's n-gram of `window` words.

    N-grams are extracted separately from each of `item_text_cols`, such as a question and its answer. A text
    shorter than `window` yields one shorter n-gram, and a text that is null or has no words yields none. Matching
    ignores ASCII case and ASCII punctuation in both documents and items.

    Returns the `keep` columns plus `n_words`, `n_hit` (matched words), `item_ids` (distinct, sorted as strings),
    `spans` (matched passages as end-exclusive word and code point offsets into the original text) and
    `contaminated` (true if at least one word and at least `min_hit_percent` percent of all words match).

    The items' total size is measured before broadcasting. An automaton uses about 35 bytes per byte of item text,
    so items totalling more than `automaton_bytes` are sharded, and the corpus is scanned once per shard.

    Each input row produces one output row, including duplicates. A null text has no words. An item with a null ID
    still matches but is omitted from `item_ids`. If `items` is empty, nothing matches. A result column replaces a
    `keep` column of the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_texts = F.explode(F.array(*map(whole_text, item_text_cols)))
    items = items.select(
        named(item_id_col).cast("string").alias("item_id"), item_texts.alias("text")
    )
    [(total_bytes,)] = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).collect()
    n_shards = max(1, math.ceil((total_bytes or 0) / automaton_bytes))

    def scan_shard(
        df: DataFrame,
        shard: int,
        keep_cols: Sequence[str],
        prior_matches: Sequence[Column],
    ) -> DataFrame:
        shard_items = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
            )
            .distinct()
            .collect()
        )
        matcher = docs.sparkSession.sparkContext.broadcast(
            WindowMatcher([tuple(item) for item in shard_items], window)
        )
        return map_texts(
            df,
            temp_text_col,
            keep_cols,
            FIELDS,
            lambda *arrays: matcher.value.scan(*arrays),
            prior_matches,
        )

    temp_text_col = f"text_{uuid.uuid4().hex}"
    df = docs.withColumn(temp_text_col, named(text_col))
    prior_matches = [F.array().cast("array<string>"), F.array().cast(SPANS)]
    for shard in range(1, n_shards):
        df = materialize(scan_shard(df, shard, [*keep, temp_text_col], prior_matches))
        prior_matches = [F.col("item_ids"), F.col("spans")]
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return scan_shard(df, 0, keep, prior_matches).withColumn(
        "contaminated", is_contaminated
    )


class WindowMatcher:
    """Matches benchmark item n-grams. Items are broadcast as raw text, and each worker builds the automaton once."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self._items = items
        self._window = window

    def scan(
        self, texts: pa.Array, prior_item_ids: pa.ListArray, prior_spans: pa.ListArray
    ) -> list:
        """Scan each text and merge its matches with the item IDs and spans from earlier scans."""
        words = _words(texts)
        rows, starts, ends, ngram_ids = self._index.occurrences(words)
        item_ids = prior_item_ids.to_pylist()
        hit_rows, row_offsets = np.unique(rows, return_index=True)
        for row, row_ngram_ids in zip(hit_rows, np.split(ngram_ids, row_offsets[1:])):
            item_ids[row] = sorted(
                {*item_ids[row], *self._index.items_with(row_ngram_ids)} - {None}
            )

        flat_prior_spans = prior_spans.flatten()
        rows, starts, ends = _merged(
            np.append(
                rows,
                np.repeat(np.arange(len(texts)), pc.list_value_length(prior_spans)),
            ),
            np.append(starts, flat_prior_spans.field("first_word")),
            np.append(ends, flat_prior_spans.field("end_word")),
        )
        byte_offsets = np.stack(
            [
                words.starts[words.bounds[rows] + starts],
                words.ends[words.bounds[rows] + ends - 1],
            ]
        )
        char_starts, char_ends = code_point_offsets(texts, rows, byte_offsets)
        spans = lists_by_row(
            rows,
            len(texts),
            first_word=starts,
            end_word=ends,
            start=char_starts,
            end=char_ends,
        )
        return [
            words.counts,
            np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            item_ids,
            spans,
        ]

    @cached_property
    def _index(self) -> _WindowIndex:
        return _WindowIndex(self._items, self._window)


class _WindowIndex:
    """An automaton over the items' n-grams, with an inverted index from n-gram to items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        words = _words(pa.array([text for _, text in items], pa.string()))
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = segment_ids(prefix_sums(ngram_counts))
        self._vocabulary = words.vocabulary
        self._automaton = WordAutomaton(
            words.codes,
            _concat_ranges(words.bounds[:-1], ngram_counts),
            lengths[item_indices],
        )
        order = np.argsort(self._automaton.final_states)
        self._windows = self._automaton.final_states[order]
        self._holders = item_indices[order]
        self._item_ids = np.array([item_id for item_id, _ in items], object)

    def occurrences(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's row index, start and end word offsets within the row, and n-gram ID, in text order."""
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()[words.codes]
        )
        # Insert an UNKNOWN sentinel after each text so matches cannot cross text boundaries.
        bounds = words.bounds + np.arange(len(words.bounds))
        matches = self._automaton.matches(
            np.insert(word_ids, words.bounds[1:], UNKNOWN)
        )
        order = np.argsort(matches[0])
        starts, ends, ngram_ids = (values[order] for values in matches)
        rows = np.searchsorted(bounds, starts, "right") - 1
        return rows, starts - bounds[rows], ends - bounds[rows], ngram_ids

    def items_with(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the IDs of the items that contain any of the given n-grams."""
        unique_ids = np.unique(ngram_ids)
        starts, ends = (
            np.searchsorted(self._windows, unique_ids, side)
            for side in ("left", "right")
        )
        return self._item_ids[
            np.unique(self._holders[_concat_ranges(starts, ends - starts)])
        ]


def _words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), WORD_BYTES)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - prefix_sums(counts)[:-1], counts
    )


def _merged(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each row."""
    if not len(rows):
        return rows, starts, ends
    order = np.lexsort([starts, rows])
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]
    offsets = rows * (ends.max() + 1)
    group_starts = np.flatnonzero(
        np.append(
            True, (starts + offsets)[1:] > np.maximum.accumulate(ends + offsets)[:-1]
        )
    )
    return (
        rows[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )
