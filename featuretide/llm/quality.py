"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featuretide.llm.batches import map_texts
from featuretide.llm.words import (
    CONTINUATION,
    ByteSet,
    Words,
    segment_ids,
    prefix_sums,
    sum_between,
    window_hashes,
)

SYMBOLS = ByteSet(rb"[#*$%&|<>]")
NOISE_MARKS = ByteSet(rb"[#*$%&<>^~{}!?]")
MENU_SEPARATOR = r"[|»›•·]|\s[>/]\s"
SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(\s|$)|[。！？؟।]"""

# Common link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "learn more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share this",
)
# Phrases typical of web page boilerplate, such as cookie banners and footers.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
)

REPEAT_WINDOW = 3
FIELDS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_share double,
    clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A line fails if its noise marks or menu separators per word exceed these. Up to two of each are always allowed.
    max_noise_per_word: float = 0.5
    max_separators_per_word: float = 0.15
    # Longer lines containing a boilerplate phrase are treated as prose that mentions it.
    max_notice_words: int = 30
    # A document fails with too few words, too many words in repeated trigrams, or too much content in failed lines.
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def clean_lines(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove lines that fail the quality rules, then evaluate each document.

    A line fails the *punctuation* rule if it has no sentence terminator or too many noise marks; the *navigation* rule
    if it is a menu or link label; and the *boilerplate* rule if it is a short legal notice or duplicates an earlier line.
    It can fail several rules. Lines are split on line feeds and words on ASCII whitespace. Blank lines are preserved.

    Returns the `keep` columns and:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, and `n_repeat_words` (words covered by a repeated
      trigram), all computed on the original text;
    - `base_failed`: whether the text is too short or too repetitive, regardless of the line-level rules;
    - the number of lines failing each rule, and `lost_share`, the fraction of `word_chars` in failed lines;
    - `clean_text`, and `kept`: true if `base_failed` is false and `lost_share` is within its threshold.

    Returns one row per input row, including duplicates. Null text is treated as empty: its counts are 0 and `kept` is
    false. Values exactly at a threshold pass. Output columns replace `keep` columns of the same name.
    """
    return map_texts(
        docs, text_col, keep, FIELDS, partial(_clean_and_score_texts, rules=rules)
    )


def _clean_and_score_texts(texts: pa.Array, rules: QualityRules) -> list:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    line_bounds = lines_per_text.offsets.to_numpy()
    words = Words(lines)
    word_bounds = words.bounds[line_bounds]
    sum_per_text = partial(sum_between, bounds=line_bounds)

    is_duplicate = _is_duplicate_line(lines, line_bounds) & (words.counts > 0)
    failure_masks = [
        _fails_punctuation(lines, words, rules),
        _fails_navigation(lines, words, rules),
        _is_boilerplate(lines, words, rules) | is_duplicate,
    ]
    failed = np.logical_or.reduce(failure_masks)
    valid_lines = pa.ListArray.from_arrays(
        prefix_sums(~failed)[line_bounds].astype(np.int32), lines.filter(~failed)
    )

    line_chars = sum_between(
        words.ends - words.starts, words.bounds
    ) - _count_matching_bytes(CONTINUATION, words)
    n_words = np.diff(word_bounds)
    word_chars = sum_per_text(line_chars)
    n_repeat_words = sum_between(
        _in_repeated_window(words.codes, word_bounds), word_bounds
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = sum_per_text(line_chars * failed) / np.maximum(word_chars, 1)
    return [
        n_words,
        word_chars,
        sum_per_text(_count_matching_bytes(SYMBOLS, words)),
        sum_per_text(is_duplicate),
        n_repeat_words,
        base_failed,
        ~base_failed & (lost_share <= rules.max_lost_share),
        *map(sum_per_text, failure_masks),
        lost_share,
        pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    ]


def _fails_punctuation(
    lines: pa.Array, words: Words, rules: QualityRules
) -> np.ndarray:
    is_noisy = _count_matching_bytes(NOISE_MARKS, words) > np.maximum(
        2, rules.max_noise_per_word * words.counts
    )
    return (words.counts > 0) & (is_noisy | ~_matches(lines, SENTENCE_END))


def _fails_navigation(lines: pa.Array, words: Words, rules: QualityRules) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    is_menu = n_separators > np.maximum(2, rules.max_separators_per_word * words.counts)
    return is_menu | _matches(lines, rf"(?i)^\PL*({'|'.join(NAVIGATION_LABELS)})\PL*$")


def _is_boilerplate(lines: pa.Array, words: Words, rules: QualityRules) -> np.ndarray:
    mask = words.counts <= rules.max_notice_words
    mask[mask] = _matches(lines.filter(mask), f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    return mask


def _is_duplicate_line(lines: pa.Array, line_bounds: np.ndarray) -> np.ndarray:
    keys = (
        segment_ids(line_bounds) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(codes: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram that occurs more than once in the same text."""
    row_ids = segment_ids(word_bounds)
    hashes = window_hashes(row_ids << 32 | codes, REPEAT_WINDOW)
    starts = np.flatnonzero(row_ids[: len(hashes)] == row_ids[REPEAT_WINDOW - 1 :])
    starts = starts[np.argsort(hashes[starts])]
    dup_indices = np.flatnonzero(np.diff(hashes[starts]) == 0)
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        np.concatenate([starts[dup_indices], starts[dup_indices + 1]])[:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated


def _count_matching_bytes(byte_set: ByteSet, words: Words) -> np.ndarray:
    return byte_set.count(words.data, words.text_bounds)


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
