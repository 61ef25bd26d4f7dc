"""Language identification using unigram models over the subword pieces of a public vocabulary.

Each language has its own distribution over pieces. A text's likelihood is marginalized over all segmentations, since
any single tokenization would favour the tokenizer's main language. Pieces never cross word boundaries, so the
likelihood factorizes over words, and each distinct word in a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featuretide.llm.batches import (
    map_batches,
    map_texts,
    named,
    split_text_batches,
    whole_text,
)
from featuretide.llm.lattice import Lattice, PieceTrie
from featuretide.llm.sampling import deterministic_uniform
from featuretide.llm.vocabularies import SPACE_MARK, piece_scores
from featuretide.llm.words import ByteSet, Words, segment_ids
from featuretide.workspace import materialize, scratch_scope

UNDETERMINED = "und"
# ASCII digits, punctuation and whitespace say little about the language, so they only act as word delimiters.
NOT_LETTERS = r"\x00-\x40\x5B-\x60\x7B-\x7F"
LETTERS = ByteSet(f"[^{NOT_LETTERS}]".encode())
# Longer runs of letters, as in scripts without spaces, are split into multiple words to bound the lattice depth.
MAX_WORD_LENGTH = 64

MAX_LANGUAGES = 256
LANGUAGES_PER_PASS = 8
# Weights for smoothing each language's distribution with the mean of all languages and with a uniform distribution.
POOLED_SMOOTHING_WEIGHT = 0.01
UNIFORM_SMOOTHING_WEIGHT = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors and piece probabilities. `log_probs` has a row per `trie` piece and a column per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: PieceTrie


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    max_rows_per_language: int = 1_000,
    iterations: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities with `iterations` rounds of expectation-maximisation, running the E-step on Spark.

    `vocabulary_path` points to a SentencePiece model; only its pieces are used. Each language is trained on a sample
    of at most `max_rows_per_language` distinct texts, while the priors use all rows. Rows with a null language are
    ignored. Empty input gives a model with no languages. Raises ValueError for more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(
        named(lang_col).cast("string").alias("lang"), whole_text(text_col).alias("text")
    ).dropna()
    row_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    pieces = piece_scores(SentencePieceProcessor(model_file=vocabulary_path))
    trie = PieceTrie([piece.replace(SPACE_MARK, " ").encode() for piece in pieces])
    uniform_log_probs = np.full(
        (len(trie.pieces), len(row_counts)), -np.log(len(trie.pieces)), np.float32
    )
    model = LanguageModel(
        tuple(row_counts), np.log(list(row_counts.values())), uniform_log_probs, trie
    )
    if row_counts:
        with scratch_scope(docs.sparkSession):
            word_counts = materialize(
                _sample_word_counts(labelled, row_counts, max_rows_per_language)
            )
            for _ in range(iterations):
                model = replace(
                    model,
                    log_probs=_smoothed_log_probs(_expected_counts(word_counts, model)),
                )
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, the whole text's most likely language as `lang_pred`, and its posterior as `score`.

    The result is "und" with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Each input row produces one output row, including duplicates. Output
    columns overwrite `keep` columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, score double"
    return map_texts(
        docs,
        text_col,
        keep,
        output_schema,
        lambda texts: _predict(texts, broadcast_model.value),
    )


def _build_lattice(trie: PieceTrie, words: pa.Array) -> Lattice:
    """Build a lattice over the lowercased words, each prefixed with the space that marks a word start in pieces."""
    return Lattice(trie, pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " "))


def _predict(texts: pa.Array, model: LanguageModel) -> list:
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    words = Words(texts, LETTERS)
    if (words.ends - words.starts > MAX_WORD_LENGTH).any():
        words = Words(
            pc.replace_substring_regex(
                texts, f"[^{NOT_LETTERS}]{{{MAX_WORD_LENGTH}}}", r"\0 "
            ),
            LETTERS,
        )
    lattice = _build_lattice(model.trie, words.vocabulary)
    row_indices = segment_ids(words.bounds)
    log_likelihoods = [
        np.bincount(row_indices, word_scores[words.codes], len(texts))
        for start in range(0, len(model.languages), LANGUAGES_PER_PASS)
        for word_scores in lattice.log_likelihoods(
            model.log_probs[:, start:][:, :LANGUAGES_PER_PASS].astype(float)
        ).T
    ]
    log_joint = np.column_stack(log_likelihoods) + model.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = np.array([*model.languages, UNDETERMINED], object)
    return [
        labels[np.where(has_letter, log_joint.argmax(axis=1), -1)],
        posterior * has_letter,
    ]


def _sample_word_counts(
    labelled: DataFrame, row_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample texts per language and return (word, language, count), where `language` is the language's index."""
    language = F.array_position(F.lit(list(row_counts)), F.col("lang")).cast("int") - 1
    candidates = labelled.select(
        language.alias("language"), "text", deterministic_uniform("text").alias("draw")
    )
    fractions = [max_rows / row_count for row_count in row_counts.values()]
    candidates = materialize(
        candidates.filter(
            F.col("draw") < F.get(F.lit(fractions), "language")
        ).distinct()
    )
    # A sample may exceed `max_rows` by chance, so lower its sampling fraction to the first excess row's draw.
    for lang_index, draws in groupby(
        sorted(candidates.select("language", "draw").collect()), itemgetter(0)
    ):
        fractions[lang_index] = next(
            (draw for _, draw in islice(draws, max_rows, None)), fractions[lang_index]
        )
    sample = candidates.filter(F.col("draw") < F.get(F.lit(fractions), "language"))
    words = F.regexp_extract_all(
        "text", F.lit(f"[^{NOT_LETTERS}]{{1,{MAX_WORD_LENGTH}}}"), 0
    )
    return (
        sample.select(F.explode(words).alias("word"), "language")
        .groupBy("word", "language")
        .count()
    )


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = broadcast_model.value.trie
        log_probs = broadcast_model.value.log_probs
        counts = np.zeros(log_probs.shape)
        for batch in split_text_batches(batches, 2**19):
            for language in pc.unique(batch.column("language")).to_pylist():
                lang_batch = batch.filter(pc.equal(batch.column("language"), language))
                lattice = _build_lattice(trie, lang_batch.column("word"))
                frequencies = lang_batch.column("count").to_numpy()
                counts[:, language] += lattice.expected_counts(
                    log_probs[:, language].astype(float), frequencies
                )
        pieces, languages = np.nonzero(counts)
        yield pa.record_batch(
            {
                "piece": pieces,
                "language": languages,
                "expected": counts[pieces, languages],
            }
        )

    partial_counts = map_batches(
        word_counts,
        compute_partial_counts,
        "piece long, language long, expected double",
    )
    pieces, languages, expected = (
        partial_counts.groupBy("piece", "language").sum("expected").toArrow().columns
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.log_probs.shape)
    counts[pieces.to_numpy(), languages.to_numpy()] = expected.to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    raw_probs = counts / np.maximum(counts.sum(axis=0), 1)
    probs = (
        (1 - POOLED_SMOOTHING_WEIGHT) * raw_probs
        + POOLED_SMOOTHING_WEIGHT * raw_probs.mean(axis=1, keepdims=True)
        + UNIFORM_SMOOTHING_WEIGHT / len(counts)
    )
    return np.log(probs / probs.sum(axis=0)).astype(np.float32)
