"""Tests for language identification: the lattice against brute-force enumeration, and the model on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featuretide.llm.language import fit_languages, identify_languages
from featuretide.llm.lattice import Lattice, PieceTrie
from featuretide.llm.queries import document_languages
from featuretide.llm.tables import DOCUMENTS
from featuretide.llm.vocabularies import PIECE_MODEL, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

TRIE = PieceTrie(
    [piece.encode() for piece in ("ab", "abc", "bc", "ca", "abcab", "é", "aé", "cccc")]
)
WORDS = ["abcabc", "", "a", "aéb", "ccc", "ccccc", "xyz"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    log_probs = np.random.default_rng(0).uniform(-9, -1, (len(TRIE.pieces), 2))
    likelihoods = [
        sum(
            np.exp(log_probs[pieces].sum(axis=0))
            for pieces in enumerate_segmentations(word.encode())
        )
        for word in WORDS
    ]
    assert Lattice(TRIE, pa.array(WORDS)).log_likelihoods(log_probs) == pytest.approx(
        np.log(likelihoods)
    )
    [[long_word_log_likelihood, _]] = Lattice(
        TRIE, pa.array(["x" * 2000])
    ).log_likelihoods(log_probs)
    assert long_word_log_likelihood == pytest.approx(
        2000 * log_probs[TRIE.pieces.index(b"x"), 0]
    )


def test_expected_counts_weight_segmentations_by_probability():
    log_probs = np.random.default_rng(0).uniform(-9, -1, len(TRIE.pieces))
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(log_probs))
    for word, count in zip(WORDS, word_counts):
        segmentations = [
            (pieces, np.exp(log_probs[pieces].sum()))
            for pieces in enumerate_segmentations(word.encode())
        ]
        for pieces, probability in segmentations:
            np.add.at(
                expected, pieces, count * probability / sum(p for _, p in segmentations)
            )
    assert Lattice(TRIE, pa.array(WORDS)).expected_counts(
        log_probs, word_counts
    ) == pytest.approx(expected)


def test_model_trained_on_few_sentences_predicts_language_from_full_text(spark):
    english = "The weather was nice and they were walking home. "
    german = "Das Wetter war schön und sie gingen heim. "
    rows = [
        ("en", english),
        ("de", german),
        ("twin of de", german),
        ("ru", "Погода была хорошая"),
    ]
    rows += [(None, "x"), ("ru", None)]
    train_df = with_conflicting_columns(
        create_df(spark, "lang string, text string", rows)
    )
    model = fit_languages(train_df, tokenizer_path(PIECE_MODEL))
    expected = {
        "THEY WERE HOME!!": "en",
        "sie war schön": "de",
        "хорошая": "ru",
        english * 500 + german * 20_000: "de",
    }
    expected |= {"хорошая" * 300_000: "ru"} | dict.fromkeys(
        [None, "", "12 + 34 ½ 🙂"], "und"
    )
    predictions = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, [*expected, *EDGE_CASE_TEXTS]), model
        )
    )
    assert [row["lang_pred"] for row in predictions[: len(expected)]] == list(
        expected.values()
    )
    assert predictions[1]["score"] == pytest.approx(0.5, abs=0.01)
    assert all(
        0 <= row["score"] <= 1 and (row["score"] == 0) == (row["lang_pred"] == "und")
        for row in predictions
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(
        create_df(spark, "lang string, text string", []), tokenizer_path(PIECE_MODEL)
    )
    assert collect_tuples(
        identify_languages(create_documents_df(spark, ["Hello"]), model)
    ) == [(0, "und", 0.0)]


def test_predicts_language_of_held_out_documents(spark, medium_sample):
    predictions_df = document_languages(spark, medium_sample).join(
        DOCUMENTS.read(spark, medium_sample), "doc_id"
    )
    outcomes = Counter(
        collect_tuples(predictions_df.selectExpr("held_out", "lang = lang_pred"))
    )
    assert outcomes.total() == 1000
    assert outcomes[True, True] > max(150, 99 * outcomes[True, False])
