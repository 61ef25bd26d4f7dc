"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from featuretide.llm import jaccard, tiles
from featuretide.llm.components import connected_components
from featuretide.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from featuretide.llm.partenum import PartEnum
from featuretide.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, records, collect_tuples


def get_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1) if tokens else 0)
    )


def brute_force_jaccard(texts, config):
    """Return each text's shingle set, each matching pair's similarity, and each text's component ID."""
    shingle_sets = [get_shingles(text, config.shingle_words) for text in texts]
    edges, components, threshold = {}, list(range(len(shingle_sets))), config.ratio
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if 2 * len(left) > len(right) > len(left) / 2 and not left.isdisjoint(right):
            if (
                similarity := Fraction(len(left & right), len(left | right))
            ) >= threshold:
                edges[a, b] = float(similarity)
                merged_ids = components[a], components[b]
                components = [
                    min(merged_ids) if component in merged_ids else component
                    for component in components
                ]
    return shingle_sets, edges, components


def generate_near_duplicates():
    """Generate shuffled chains and clusters of edited texts of varying length, just above and below the thresholds."""
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "A b", "a\tB", "a b c"]
    boilerplate = words(Random(1), 60)
    for size in (4, 7, 11, 12, 20, 33, 60, 140, 400, 3000):
        original = current = words(rng, size)
        for _ in range(4):
            current = [
                *current[rng.randint(0, size // 12) :],
                *words(rng, rng.randint(1, 1 + size // 12)),
            ]
            texts.append(" ".join(current))
        texts += [
            " ".join(original),
            "  ".join(original).upper(),
            " ".join([*boilerplate, *words(rng, size)]),
        ]
    base_words = words(rng, 120)
    for _ in range(60):
        edit_positions = set(rng.sample(range(120), rng.randint(1, 3)))
        texts.append(
            " ".join(
                words(rng, 1)[0] if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_meet_minimum_signature_overlap(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(threshold)
    for union_size in [*range(1, 120), 500, 5000] * 4:
        # A narrow value range skews the elements into a few partitions and leaves the rest empty.
        elements = rng.integers(
            0, 2 ** int(rng.choice([64, 64, 61])), union_size, np.uint64
        )
        n_differences = int(union_size * (1 - threshold))
        n_left_only = rng.choice(
            [0, n_differences // 2, rng.integers(n_differences + 1)]
        )
        pair = (
            elements[: union_size - n_differences + n_left_only],
            elements[n_left_only:],
        )
        left, right = (
            {
                band.number: (band, set(sigs))
                for band, sigs in scheme.signatures(np.sort(s))
            }
            for s in pair
        )
        assert any(
            len(sigs & right[n][1]) > band.spare
            for n, (band, sigs) in left.items()
            if n in right
        )


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(4, 5))
    shingle_sets = (
        np.sort(rng.integers(0, 2**64, size, np.uint64))
        for size in rng.integers(60, 400, 2000)
    )
    signatures = np.concatenate(
        [sigs for shingles in shingle_sets for _, sigs in scheme.signatures(shingles)]
    )
    assert len(set(signatures)) == len(signatures)


def test_intersection_sizes_accumulate_across_matrix_slices(monkeypatch):
    monkeypatch.setattr(tiles, "MATRIX_CELLS", 50)
    rng = np.random.default_rng(0)
    left, right = (
        [rng.choice(60, 25, replace=False) for _ in range(count)] for count in (4, 6)
    )
    assert tiles.intersection_sizes(left, right).tolist() == [
        [len(set(a) & set(b)) for b in right] for a in left
    ]


def test_connected_components_maps_chain_and_star_nodes_to_min_id(spark):
    chain = list(range(40))
    Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (51, None),
        (0, 0),
    ]
    roots = dict(
        collect_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("crowd", [2, jaccard.CROWD])
def test_components_match_brute_force_when_clusters_span_many_blocks(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    texts = generate_near_duplicates()
    config = SimilarityConfig(3, 0.9)
    shingle_sets, _, components = brute_force_jaccard(texts, config)
    result_df = jaccard_components(create_documents_df(spark, texts), config)
    assert collect_tuples(result_df, "doc_id", "n_shingles", "component_id") == list(
        zip(range(999), map(len, shingle_sets), components)
    )


@pytest.fixture
def sets_sent(monkeypatch):
    """Record how many shingle sets each join sends to tiles for verification."""
    counts, original_checked = [], jaccard._checked

    def checked_spy(candidates_df, *args):
        counts.append(
            sum(blocks for (blocks,) in collect_tuples(candidates_df, "other.blocks"))
        )
        return original_checked(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_checked", checked_spy)
    return counts


def test_variants_similar_only_to_original_skip_pairwise_comparison(spark, sets_sent):
    rng = Random(0)
    original = words(rng, 300)

    def generate_variant():
        edit_positions = set(rng.sample(range(300), 5))
        return " ".join(
            words(rng, 1)[0] if i in edit_positions else word
            for i, word in enumerate(original)
        )

    texts = [
        " ".join(original) if doc_id == 700 else generate_variant()
        for doc_id in range(1500)
    ]
    result_df = jaccard_components(
        create_documents_df(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert collect_tuples(result_df, "component_id") == [(0,)] * len(texts)
    assert sets_sent == [0]


def test_join_on_templated_pages_scales_linearly_and_keeps_pairs_at_threshold(
    spark, sets_sent, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 8)
    template = [f"shared{i}" for i in range(160)]

    def make_page(page_id, n_unique_words):
        return " ".join(
            [*template, *(f"page{page_id}word{i}" for i in range(n_unique_words))]
        )

    # Two pages match if they have at most 40 non-template words in total.
    texts = [
        make_page(0, 20),
        make_page(1, 20),
        *(make_page(page_id, 21) for page_id in range(2, 800)),
        f"{make_page(5, 21)} more",
    ]
    edges_df, _ = jaccard_join(
        create_documents_df(spark, texts), SimilarityConfig(1, 0.8)
    )
    assert collect_tuples(edges_df, "class_id", "other_class_id") == [(0, 1), (5, 800)]
    assert sets_sent[0] < 10 * len(texts)


@pytest.mark.parametrize("crowd", [1, jaccard.CROWD])
def test_join_returns_all_edges_between_equivalence_classes(spark, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    texts = generate_near_duplicates()
    shingle_sets, expected, _ = brute_force_jaccard(texts, SimilarityConfig())
    edges_df, members_df = jaccard_join(create_documents_df(spark, texts))
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert collect_tuples(members_df, "doc_id", "class_id") == list(
        enumerate(class_ids)
    )
    assert collect_tuples(edges_df) == [
        (a, b, similarity)
        for (a, b), similarity in expected.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert 0.8 in expected.values()


def test_drop_near_duplicates_handles_string_duplicate_and_null_ids(spark):
    text = generate_text(1, 100)
    rows = [
        ("b", text),
        ("a", f"{text} End."),
        ("c", text),
        ("d", generate_text(2)),
        ("d", generate_text(2)),
        ("e", None),
        ("f", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "name string, text string", [*rows, (None, text)])
    )
    deduplicated_df = drop_near_duplicates(docs_df, id_col="name")
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row["name"] or "" for row in records(deduplicated_df)) == [
        "",
        "a",
        "d",
        "e",
        "f",
    ]


def test_sample_groups_match_brute_force(spark, medium_sample, sample_texts):
    shingle_sets, edges, components = brute_force_jaccard(
        sample_texts.values(), SimilarityConfig(3, 0.9)
    )
    actual = collect_tuples(
        near_duplicate_groups(spark, medium_sample),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == list(zip(sample_texts, map(len, shingle_sets), components))
    assert min(edges.values()) < 1


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
