"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from featuretide.llm.automaton import UNKNOWN, WordAutomaton
from featuretide.llm.decontamination import find_contamination
from featuretide.llm.queries import benchmark_contamination
from featuretide.llm.tables import BENCHMARK
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import create_df


def words_of(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(texts, items):
    """Yield the word count, matched word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


@pytest.mark.parametrize("n_patterns", [0, 1, 40])
@pytest.mark.parametrize("n_words", [0, 1, 70, 1000])
def test_automaton_finds_nested_and_overlapping_patterns_across_lanes(
    n_patterns, n_words
):
    rng = np.random.default_rng(n_patterns + n_words)
    source = rng.integers(0, 2, 60)
    text = rng.choice([0, 1, UNKNOWN], n_words, p=[0.49, 0.49, 0.02])
    starts = rng.integers(0, 50, n_patterns)
    lengths = rng.integers(1, 8, n_patterns)
    automaton = WordAutomaton(source, starts, lengths)
    expected = {
        (position, position + length, state)
        for start, length, state in zip(starts, lengths, automaton.final_states)
        for position in range(n_words)
        if np.array_equal(
            text[position : position + length], source[start : start + length]
        )
    }
    assert sorted(zip(*automaton.matches(text))) == sorted(expected)


def test_large_benchmark_does_not_materialize_corpus(spark):
    items = [(item_id, generate_text(item_id, 100)) for item_id in range(3000)]
    result_df = find_contamination(
        create_documents_df(spark, [items[2999][1], generate_text(3000)]),
        create_df(spark, BENCHMARK.schema, items),
    )
    assert result_df.inputFiles() == []
    assert [
        (row["n_hit"], row["item_ids"]) for row in collect_sorted_by_id(result_df)
    ] == [(100, ["2999"]), (0, [])]


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 200], ids=["one automaton", "several"]
)
def test_edge_case_texts_and_items_match_brute_force(spark, automaton_bytes):
    long_item = generate_text(1, 30)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, "É é"),
        (3, "ab ab"),
        (None, "wide"),
        (4, None),
    ]
    items += [(5, "?!"), (6, "they ll")]
    short_prefix = " ".join(long_item.split()[:12])
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.upper(),
        short_prefix,
        short_prefix,
        f"{generate_text(2, 50_000)} {long_item}",
        "a wide b",
        "cab ab",
    ]
    benchmark_df = create_df(spark, BENCHMARK.schema, items)
    rows = collect_sorted_by_id(
        find_contamination(
            create_documents_df(spark, texts),
            benchmark_df,
            automaton_bytes=automaton_bytes,
        )
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows] == list(
        brute_force_contamination(texts, items)
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Où est né Émile?", "À Paris, 1840")],
    )
    text = "🙂 Quiz -- Où  EST né\nÉmile ?? Réponse: À PARIS (1840)."
    [row] = collect_sorted_by_id(
        find_contamination(
            create_documents_df(spark, [text]),
            benchmark_df,
            item_text_cols=["question", "answer"],
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "Où  EST né\nÉmile",
        "À PARIS (1840",
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = create_documents_df(
        spark, ["needle" + " hay" * 19, "needle" + " hay" * 20, ""]
    )
    rows = collect_sorted_by_id(
        find_contamination(docs_df, create_df(spark, BENCHMARK.schema, [(1, "needle")]))
    )
    assert [row["contaminated"] for row in rows] == [True, False, False]
    assert (
        find_contamination(docs_df, create_df(spark, BENCHMARK.schema, []))
        .filter("n_hit = 0")
        .count()
        == 3
    )


def test_sample_report_matches_brute_force(spark, medium_sample, sample_texts):
    items = zip(*pq.read_table(BENCHMARK.path(medium_sample)).to_pydict().values())
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            0 < n_words <= 20 * n_hit,
        )
        for doc_id, (n_words, n_hit, ids) in zip(
            sample_texts, brute_force_contamination(sample_texts.values(), items)
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(benchmark_contamination(spark, medium_sample))
    ] == expected
    assert any(row[-1] for row in expected)
