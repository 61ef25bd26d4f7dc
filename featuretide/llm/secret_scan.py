"""Detect and redact credentials using three regexes and a conditional random field (CRF) token tagger."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.llm.batches import map_texts, named, whole_text
from featuretide.llm.crf import LinearChainCrf, fit_crf
from featuretide.llm.sampling import bounded_sample
from featuretide.llm.secret_examples import generate_training_examples
from featuretide.llm.secret_features import N_FEATURES, token_features
from featuretide.llm.words import code_point_offsets, segment_ids

# Secret kind -> (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

OUTSIDE, BEGIN, INSIDE = range(3)
SNIPPET_CHARACTERS = 80
SPANS = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[str, int, int]


def fit_secret_tagger(
    docs: DataFrame,
    *,
    max_rows: int = 1_000,
    examples: int = 3_000,
    text_col: str = "text",
) -> LinearChainCrf:
    """Train the tagger on a sample of at most `max_rows` texts, using one snippet per text.

    Real credentials are rare and unlabelled, so the snippets provide negative examples from this corpus. Another
    `examples` synthetic texts are generated by injecting random credentials and hard negatives into them. Regex
    matches are also labelled as secrets. Null texts are treated as empty; with no text, built-in prose is used.
    """
    text = whole_text(text_col)
    offset = 1 + F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - SNIPPET_CHARACTERS, F.lit(1))
    ).cast("int")
    sample = bounded_sample(
        docs.select(F.substring(text, offset, SNIPPET_CHARACTERS).alias("text")),
        "text",
        max_rows,
    )
    snippets = sorted({row.text for row in sample.collect()})
    texts, spans = zip(
        *generate_training_examples(snippets, examples),
        *((snippet, []) for snippet in snippets),
    )

    batch = pa.array(texts, pa.string())
    tokens, features = token_features(batch)
    starts, ends = code_point_offsets(
        batch, segment_ids(tokens.bounds), np.stack([tokens.starts, tokens.ends])
    )
    tags = np.full(len(tokens), OUTSIDE)
    for row, regex_spans in enumerate(_find_regex_spans(batch)):
        row_slice = slice(tokens.bounds[row], tokens.bounds[row + 1])
        for start, end in [*(span[1:] for span in regex_spans), *spans[row]]:
            overlapping = row_slice.start + np.flatnonzero(
                (starts[row_slice] < end) & (ends[row_slice] > start)
            )
            tags[overlapping], tags[overlapping[:1]] = INSIDE, BEGIN
    return fit_crf(features, tags, tokens.bounds, n_features=N_FEATURES, n_tags=3)


def find_secrets(
    docs: DataFrame,
    tagger: LinearChainCrf,
    *,
    whole_matches: bool = False,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each text's secret `spans` as end-exclusive code point offsets.

    Each regex in `PATTERNS` yields its leftmost non-overlapping matches; matches of different kinds may overlap.
    Tagger spans not contained in any regex match are added with kind "tagged". Spans are sorted by start, then by
    kind in `KINDS` order. An assignment span covers only the value; with `whole_matches` it starts at the key,
    such as "password".

    Returns one row per input row, including duplicates. Null texts have no spans. The output column replaces a
    `keep` column of the same name.
    """
    return map_texts(
        docs,
        text_col,
        keep,
        f"spans {SPANS}",
        lambda texts: [_find_secret_spans(texts, tagger, whole_matches)],
    )


def redact_secrets(
    docs: DataFrame,
    tagger: LinearChainCrf,
    *,
    placeholder: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret in `docs` with `placeholder`, merging overlapping spans. Null texts stay null."""
    is_null_col, redacted_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("was_null", "redacted")
    )
    flagged = docs.withColumn(is_null_col, named(text_col).isNull())
    passthrough_cols = [name for name in flagged.columns if name != text_col]
    redact_batch = partial(_redact, tagger=tagger, placeholder=placeholder)
    result = map_texts(
        flagged, text_col, passthrough_cols, f"{redacted_col} string", redact_batch
    )
    return result.withColumn(
        text_col, F.when(~F.col(is_null_col), F.col(redacted_col))
    ).select(*map(named, docs.columns))


def _redact(texts: pa.Array, tagger: LinearChainCrf, placeholder: str) -> list:
    results = []
    for text, spans in zip(texts.to_pylist(), _find_secret_spans(texts, tagger)):
        parts, cursor = [], 0
        for _, start, end in spans:
            if start > cursor or not parts:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        results.append(placeholder.join([*parts, text[cursor:]]))
    return [results]


def _find_secret_spans(
    texts: pa.Array, tagger: LinearChainCrf, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row = _find_regex_spans(texts, whole_matches)
    for row, tagged in _find_tagged_spans(texts, tagger).items():
        matched = sorted(span[1:] for span in spans_by_row[row])
        # Maximum end offset of the regex matches that start at or before each tagged span.
        max_ends = np.maximum.accumulate([0, *(end for _, end in matched)])
        max_ends = max_ends[
            np.searchsorted(
                [start for start, _ in matched], [start for start, _ in tagged], "right"
            )
        ]
        spans_by_row[row] += [
            (TAGGED, start, end)
            for (start, end), max_end in zip(tagged, max_ends)
            if end > max_end
        ]
    return [
        sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for spans in spans_by_row
    ]


def _find_regex_spans(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    group = 0 if whole_matches else 1
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans_by_row


def _find_tagged_spans(
    texts: pa.Array, tagger: LinearChainCrf
) -> dict[int, list[tuple[int, int]]]:
    """Decode BIO tags into secret spans keyed by row index, omitting rows without spans."""
    tokens, features = token_features(texts)
    tags = np.append(tagger.decode(features, tokens.bounds), OUTSIDE)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    is_continuation[tokens.bounds] = False
    first_indices = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
    last_indices = np.flatnonzero((tags[:-1] != OUTSIDE) & ~is_continuation[1:])
    rows = np.searchsorted(tokens.bounds, first_indices, "right") - 1
    # Treat a trailing period as sentence punctuation rather than part of the secret.
    ends = tokens.ends[last_indices] - (
        tokens.data[tokens.ends[last_indices] - 1] == ord(".")
    )
    starts, ends = code_point_offsets(
        texts, rows, np.stack([tokens.starts[first_indices], ends])
    )
    spans_by_row = {}
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        if end > start:
            spans_by_row.setdefault(row, []).append((start, end))
    return spans_by_row
