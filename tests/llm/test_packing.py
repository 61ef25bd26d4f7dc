"""Tests that sequence packing is lossless and uses close to the minimum number of sequences."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from featuretide.llm import token_ids
from featuretide.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    cut_pieces,
    pack_pieces,
)
from featuretide.llm.queries import packing_plan
from featuretide.llm.token_ids import ByteLevelEncoder
from featuretide.llm.vocabularies import BYTE_LEVEL_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, records, collect_tuples


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_validated_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return list(sequence_lengths.values())


@pytest.mark.parametrize("remembered_words", [0, 10**6])
def test_cached_encoding_matches_reference_tokenizer(
    encode, monkeypatch, remembered_words
):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", remembered_words)
    rng = Random(0)
    encoder = ByteLevelEncoder(tokenizer_path(BYTE_LEVEL_TOKENIZER))
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]
    fragments = [
        *whitespace,
        *[" ", "\n"] * 12,
        "a",
        "é",
        "ß",
        "'s",
        "'",
        "12",
        "!",
        "<|endoftext|>",
        "…",
        "\x7f",
        "🙂",
    ]
    for _ in range(2):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *("".join(rng.choices(fragments, k=20)) for _ in range(1000)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
            map(encode, texts)
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(tokenizer_path("word_bpe_49k.json"))


def test_each_placement_minimizes_sum_of_squares():
    def compute_placement_cost(target_bin, size):
        capacity_counts = Counter(
            capacity - size * (bin_id == target_bin)
            for bin_id, capacity in enumerate(free_capacities)
        )
        return sum(count**2 for capacity, count in capacity_counts.items() if capacity)

    rng = Random(0)
    packer = SumOfSquaresPacker(20)
    free_capacities = []
    for size in rng.choices(range(1, 21), k=300):
        candidate_bins = [
            bin_id
            for bin_id, capacity in enumerate(free_capacities)
            if capacity >= size
        ]
        target_bin, offset = packer.place(size)
        if candidate_bins:
            assert compute_placement_cost(target_bin, size) == min(
                compute_placement_cost(bin_id, size) for bin_id in candidate_bins
            )
        else:
            free_capacities.append(20)
        assert offset == 20 - free_capacities[target_bin] <= 20 - size
        free_capacities[target_bin] -= size


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    pieces_df = cut_pieces(
        create_documents_df(spark, texts),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64, pieces_per_shard=70)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }
    packed_pieces = records(packed_df)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece["piece"]):
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        assert piece["length"] == 64 or piece["piece"] == 0
        tokens_by_doc[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]].tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0] for doc_id, text in enumerate(texts)
    }
    assert max(get_validated_sequence_lengths(packed_pieces)) == 64


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(
            spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, None)]
        )
    )
    path = tokenizer_path(BYTE_LEVEL_TOKENIZER)
    packed_df = pack_pieces(cut_pieces(docs_df, path, keep=docs_df.columns))
    assert collect_tuples(
        packed_df.filter("id = 'extra'"), "doc_id", "length", "offset"
    ) == [(1, 3, 0), (1, 3, 3), (None, 1, 6)]
    assert pack_pieces(cut_pieces(docs_df.limit(0), path)).count() == 0


def test_pieces_with_invalid_length_are_kept_unassigned(spark):
    packed_df = pack_pieces(
        create_df(spark, "length int", [(0,), (4,), (5,), (None,)]), capacity=4
    )
    assert collect_tuples(packed_df) == [
        (0, None, None),
        (4, 0, 0),
        (5, None, None),
        (None, None, None),
    ]


def test_packing_plan_is_complete_and_near_optimal_on_sample(
    spark, encode, medium_sample, sample_texts
):
    pieces = records(packing_plan(spark, medium_sample))
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text in sample_texts.items()
    }
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    sequence_lengths = get_validated_sequence_lengths(pieces)
    assert sum(sequence_lengths) == sum(map(len, tokens_by_doc.values()))
    assert max(sequence_lengths) == 2048
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 3
