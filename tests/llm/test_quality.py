"""Tests for line-level quality filtering against a reference implementation and labeled data."""

import re
from collections import Counter

import pytest

from featuretide.llm.quality import QualityRules, clean_lines
from featuretide.llm.queries import quality_report
from featuretide.llm.tables import LABELS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a b c\n\n \n \na b c",
        generate_text(1, 700_000),
        *sample_texts.values(),
    ]
    rows = collect_sorted_by_id(
        clean_lines(create_documents_df(spark, texts)).select("doc_id", *METRIC_COLUMNS)
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == [
        compute_reference_metrics(text) for text in texts
    ]


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    expected_counts_by_line = {
        "A heading without a stop": (1, 0, 0),
        "WIN!! BIG!! NOW!! $$$": (1, 0, 0),
        "News. | Sport | Weather | Shop": (0, 1, 0),
        "  Read more...": (0, 1, 0),
        "This site uses cookies.": (0, 0, 1),
        "It was said before.": (0, 0, 1),
    }
    prefix = f"It was said before.\n{generate_text(1)}\n"
    suffix = f"{generate_text(2)} They changed their privacy policy."
    rows = collect_sorted_by_id(
        clean_lines(
            create_documents_df(
                spark,
                [f"{prefix}\n{line}\n{suffix}" for line in expected_counts_by_line],
            )
        )
    )
    for row, counts in zip(rows, expected_counts_by_line.values(), strict=True):
        assert (
            row["n_punctuation_lines"],
            row["n_navigation_lines"],
            row["n_boilerplate_lines"],
        ) == counts
        assert (row["clean_text"], row["kept"]) == (f"{prefix}\n{suffix}", True)


def test_rejects_documents_exceeding_max_lost_share(spark):
    clean_text = generate_text(1)
    word_chars = len(clean_text.replace(" ", ""))
    texts = [
        f"{clean_text}\n{'x' * word_chars}",
        f"{clean_text}\n{'x' * (word_chars + 1)}",
        generate_text(1, 49),
        generate_text(1, 50),
        None,
    ]
    rows = collect_sorted_by_id(
        clean_lines(create_documents_df(spark, texts), QualityRules(max_lost_share=0.5))
    )
    assert [row["kept"] for row in rows] == [True, False, False, True, False]
    assert rows[0]["lost_share"] == pytest.approx(0.5)
    assert rows[-1]["clean_text"] == ""


def test_filter_decisions_agree_with_labels(spark, medium_sample):
    labeled_df = quality_report(spark, medium_sample).join(
        LABELS.read(spark, medium_sample), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(labeled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
