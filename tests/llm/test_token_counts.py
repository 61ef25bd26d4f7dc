"""Tests for the token-counting transducer, using SentencePiece as the reference."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from featuretide.llm import token_counts
from featuretide.llm.queries import token_lengths
from featuretide.llm.token_counts import TokenCounter, compose_maps, count_tokens
from featuretide.llm.vocabularies import PIECE_MODEL, piece_scores, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def model_bytes():
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


@pytest.mark.parametrize("chunk_length", [1, 7, 256])
def test_counts_are_independent_of_chunk_boundaries(model_bytes, library, chunk_length):
    rng = Random(0)
    pieces = list(piece_scores(library))
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 32_000])], k=12))
        for _ in range(400)
    ]
    # Within a run of a repeated pattern, the transducer state depends on where the run started, however far back.
    patterns = (" ", "-", "=", "ab", "0")
    repetitive_texts = [
        f"{prefix}{pattern * count}."
        for prefix in ("", "a")
        for pattern in patterns
        for count in (33, 999)
    ]
    texts = [*EDGE_CASE_TEXTS[1:], *random_texts, *repetitive_texts]
    assert TokenCounter(model_bytes, chunk_length).count(texts).tolist() == list(
        map(len, library.encode(texts))
    )


def test_counts_are_unaffected_by_transition_cache_eviction(
    model_bytes, library, sample_texts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 100)
    counter = TokenCounter(model_bytes)
    for text in list(sample_texts.values())[:5]:
        assert counter.count([text]).tolist() == [len(library.encode(text))]


def test_compose_maps_sums_counts_along_each_chain():
    successors = np.array([3, 2, -1, 4, 2, -1])
    emitted_counts = np.array([1, 20, 300, 4000, 50_000, 7])
    assert compose_maps(successors, emitted_counts).tolist() == [
        54_301,
        320,
        300,
        54_300,
        50_300,
        7,
    ]


def test_counts_edge_case_and_long_texts_without_truncation(spark, library):
    texts = [*EDGE_CASE_TEXTS, "the quick brown fox " * 300_000]
    expected = [
        (n, len((text or "").encode()), len(library.encode(text or "")))
        for n, text in enumerate(texts)
    ]
    assert (
        collect_tuples(
            count_tokens(create_documents_df(spark, texts), tokenizer_path(PIECE_MODEL))
        )
        == expected
    )


def test_token_lengths_match_sentencepiece_on_sample(
    spark, library, medium_sample, sample_texts
):
    counts = map(len, library.encode(list(sample_texts.values())))
    expected = [
        (n, len(text.encode()), count, count > 4096)
        for (n, text), count in zip(sample_texts.items(), counts)
    ]
    assert collect_tuples(token_lengths(spark, medium_sample)) == expected
