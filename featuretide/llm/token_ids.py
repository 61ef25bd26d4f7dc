"""Encode texts as byte-level BPE token ids, with a per-worker cache to avoid retokenizing repeated words."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from featuretide.llm.words import ByteSet, prefix_sums, slice_strings, text_bytes

# Cache capacity, at about 40 bytes per word. Frequent words tend to appear first, so entries are never evicted.
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 2_000

BLANKS = ByteSet(rb"[ \n]")
# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
WIDE_SPACE_BYTES = ByteSet(rb"[\x80\x81\x9A\xC2]")


class ByteLevelEncoder:
    """Caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level BPE tokenizer never merges whitespace into the preceding word, so texts can be split there
    and each part looked up independently. Other tokenizer types raise `ValueError`.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        if not _splits_before_whitespace(json.loads(self._definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_bounds = text_bytes(texts)
        split_points = _find_safe_split_points(data, text_bounds)
        words = slice_strings(data, split_points).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_bounds)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        # Build the hash table on the batch's vocabulary, which is much smaller than the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        if len(self._words) < REMEMBERED_WORDS and ids.nbytes < 40 * REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.LargeListArray:
        ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words.slice(start, WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        bounds = np.searchsorted(
            prefix_sums(self._token_bytes[ids]), text_bytes(words)[1]
        )
        return pa.LargeListArray.from_arrays(bounds, ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Regular vocabulary entries use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes


def _find_safe_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces or newlines guaranteed to follow non-whitespace."""
    is_split = np.zeros(len(data) + 1, bool)
    prev_bytes = data[1:-1]
    follows_non_whitespace = (prev_bytes > ord(" ")) & ~(
        (prev_bytes >= 0x80) & WIDE_SPACE_BYTES.mask(data[:-2])
    )
    is_split[2:-1] = BLANKS.mask(data[2:]) & follows_non_whitespace
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)


def _splits_before_whitespace(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config["model"].get("type", "BPE") == "BPE"
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )
