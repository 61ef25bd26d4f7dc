"""Token features for the secret tagger: token shape, neighbouring tokens and separators, and file type."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuretide.llm.secret_examples import TOKEN_PREFIXES
from featuretide.llm.words import ByteSet, Words, segment_ids, sum_between, text_bytes

TOKEN_BYTES = ByteSet(rb"[A-Za-z0-9+/_.\x80-\xFF-]")

# Character classes in a token's shape bitmask. The last matches bytes that never occur in lowercase hex or UUIDs.
CHARACTER_KINDS = [
    ByteSet(kind)
    for kind in (
        rb"[a-z]",
        rb"[A-Z]",
        rb"\d",
        rb"[+/_-]",
        rb"\.",
        rb"[\x80-\xFF]",
        rb"[^0-9a-f-]",
    )
]
LENGTH_BIN_EDGES = (4, 6, 8, 12, 16, 20, 28, 48)
# The change rate is the fraction of positions where a token switches between lowercase, uppercase and digits.
CHANGE_RATE_BIN_EDGES = (0.1, 0.25, 0.4, 0.55)
# Character classes in the bitmask for the gap between two tokens.
GAP_KINDS = [
    ByteSet(kind) for kind in (rb"[\n\r]", rb"[=:]", rb"""["'`]""", rb"[ \t]", rb"@")
]
LINE_BREAK, ASSIGNMENT = 1, 2
# Lexical cues about a token or its neighbours: a known credential prefix, a PEM delimiter, a secret keyword,
# a non-secret identifier keyword, or the username in a URL. The first matching pattern takes precedence.
CUES = (
    rf"^(AKIA|{'|'.join(TOKEN_PREFIXES)}).{{12}}",
    r"^-----|-----$",
    r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|key|auth|credentials?|bearer)$",
    r"(?i)(^|[_.-])(id|uuid|commit|checksum|digest|hash|sha\d*|md5|version)$",
    r"^//",
)
PROSE, SETTINGS_FILE, KEY_FILE = range(3)

_CARDINALITIES = {
    "kinds": 2 ** len(CHARACTER_KINDS),
    "length": len(LENGTH_BIN_EDGES) + 1,
    "changes": len(CHANGE_RATE_BIN_EDGES) + 1,
    "cue": len(CUES) + 1,
    "cue_before": len(CUES) + 1,
    "cue_two_before": len(CUES) + 1,
    "cue_after": len(CUES) + 1,
    "gap_before": 2 ** len(GAP_KINDS),
    "gap_after": 2 ** len(GAP_KINDS),
    "file": 3,
}
# Each entry defines a feature cross of the categorical attributes above.
FEATURES = (
    ("kinds",),
    ("kinds", "length"),
    ("length", "changes"),
    ("cue", "file"),
    ("cue_before", "gap_before"),
    ("cue_before", "changes"),
    ("cue_two_before", "gap_before"),
    ("cue_after", "gap_after"),
)
_FEATURE_SIZES = [
    math.prod(_CARDINALITIES[name] for name in feature) for feature in FEATURES
]
N_FEATURES = sum(_FEATURE_SIZES)


def token_features(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """Return the tokens of `texts` and an array of per-token feature indices for each entry in `FEATURES`."""
    tokens = Words(texts, TOKEN_BYTES)
    attrs = {
        name: values[tokens.codes]
        for name, values in _token_shape_features(tokens.vocabulary).items()
    }
    non_empty = tokens.counts > 0
    first_indices = tokens.bounds[:-1][non_empty]
    last_indices = tokens.bounds[1:][non_empty] - 1

    def shift(values: np.ndarray, offset: int, fill_value: int = 0) -> np.ndarray:
        shifted = np.roll(values, -offset)
        shifted[first_indices if offset < 0 else last_indices] = fill_value
        return shifted

    attrs["gap_after"] = _byte_class_bitmasks(
        GAP_KINDS, tokens.data, np.append(tokens.starts, len(tokens.data))
    )
    attrs["gap_after"][last_indices] = LINE_BREAK
    attrs["gap_before"] = shift(attrs["gap_after"], -1, LINE_BREAK)
    attrs["cue_before"] = shift(attrs["cue"], -1)
    attrs["cue_two_before"] = shift(attrs["cue_before"], -1)
    attrs["cue_after"] = shift(attrs["cue"], 1)

    assignments = sum_between(attrs["gap_after"] & ASSIGNMENT > 0, tokens.bounds)
    is_key_file = pc.match_substring_regex(texts, "PRIVATE KEY-----").to_numpy(
        zero_copy_only=False
    )
    file_types = np.select(
        [is_key_file, assignments >= np.maximum(3, tokens.counts / 8)],
        [KEY_FILE, SETTINGS_FILE],
        PROSE,
    )
    attrs["file"] = file_types[segment_ids(tokens.bounds)]

    features = []
    for i, feature in enumerate(FEATURES):
        cross_indices = np.zeros(len(tokens), np.int64)
        for name in feature:
            cross_indices = cross_indices * _CARDINALITIES[name] + attrs[name]
        features.append(sum(_FEATURE_SIZES[:i]) + cross_indices)
    return tokens, features


def _token_shape_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute shape and cue attributes for each distinct token, ignoring trailing periods."""
    vocabulary = pc.ascii_rtrim(vocabulary, ".")
    data, bounds = text_bytes(vocabulary)
    lengths = np.diff(bounds)
    class_ids = sum(
        kind.mask(data) * np.uint8(class_id)
        for class_id, kind in enumerate(CHARACTER_KINDS[:3], 1)
    )
    changes = np.zeros(len(data) + 2, bool)
    changes[1:-2] = (
        (class_ids[1:] != class_ids[:-1]) & (class_ids[1:] > 0) & (class_ids[:-1] > 0)
    )
    # Ignore changes at the start of a token, since an initial capital carries no signal.
    changes[bounds], changes[bounds + 1] = False, False
    cue_masks = [
        pc.match_substring_regex(vocabulary, cue).to_numpy(zero_copy_only=False)
        for cue in CUES
    ]
    return {
        "kinds": _byte_class_bitmasks(CHARACTER_KINDS, data, bounds),
        "length": np.digitize(lengths, LENGTH_BIN_EDGES),
        "changes": np.digitize(
            sum_between(changes, bounds) / np.maximum(lengths, 1), CHANGE_RATE_BIN_EDGES
        ),
        "cue": np.select(cue_masks, range(1, len(CUES) + 1)),
    }


def _byte_class_bitmasks(
    byte_classes: list[ByteSet], data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a bitmask of the `byte_classes` present in each segment between consecutive `bounds`."""
    all_bytes = np.arange(256, dtype=np.uint8)
    table = sum(
        byte_class.mask(all_bytes) * np.uint8(1 << bit)
        for bit, byte_class in enumerate(byte_classes)
    )
    bits = np.frombuffer(data.tobytes().translate(table.tobytes()) + b"\0", np.uint8)
    return np.bitwise_or.reduceat(bits, bounds)[:-1] * (np.diff(bounds) > 0)
