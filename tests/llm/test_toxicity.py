"""Tests for the toxicity grammar on single sentences and the learned lexicon on held-out texts.

All abusive examples are synthetic.
"""

from collections import Counter

import pytest

from featuretide.llm import toxicity
from featuretide.llm.queries import toxicity_scores
from featuretide.llm.tables import LABELS
from featuretide.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from featuretide.llm.transducers import Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

# Maps each sentence to its expected (matched clause, pattern, is toxic).
SENTENCES = {
    "Voilà. Well, you are an IDIOT, sir.": ("you are an IDIOT", "aimed insult", True),
    "What a stupid idiot!": ("What a stupid idiot", "insult", True),
    "That was a stupid mistake.": ("That was a stupid mistake", "insult", False),
    "You’re not a stupid idiot.": (
        "You’re not a stupid idiot",
        "negated aimed insult",
        False,
    ),
    "No, you are an idiot.": ("you are an idiot", "aimed insult", True),
    "She said that you are an idiot.": (
        "She said that you are an idiot",
        "reported aimed insult",
        False,
    ),
    "A note: “Go. You moron.” Odd.": ("You moron", "reported aimed insult", False),
    "She said so. You moron.": ("You moron", "aimed insult", True),
    "I will kill you.": ("I will kill you", "threat", True),
    "Ich werde dich töten.": ("Ich werde dich töten", "threat", True),
    "I would never hurt you.": ("I would never hurt you", "negated threat", False),
}


def test_composition_applies_transducers_in_sequence():
    alternate_case = Transducer(
        False,
        lambda upper, symbol: (not upper, symbol.upper() if upper else symbol, 2.0),
    )
    delay = Transducer(
        "-",
        lambda previous, symbol: (symbol, previous, 3.0 if symbol.isupper() else 1.0),
    )
    transitions = alternate_case.then(delay).table("ab")
    state = 0
    outputs = []
    for symbol in (0, 0, 1, 1):
        state, *output = transitions[state][symbol]
        outputs.append(tuple(output))
    assert outputs == [("-", 2.0), ("a", 6.0), ("A", 2.0), ("b", 6.0)]


def test_clause_scores_depend_on_context(spark):
    rows = collect_sorted_by_id(score_toxicity(create_documents_df(spark, SENTENCES)))
    for row, (text, expected) in zip(rows, SENTENCES.items(), strict=True):
        [clause] = row["clauses"]
        assert (
            text[clause["start"] : clause["end"]],
            clause["pattern"],
            row["score"] >= 0.7,
        ) == expected


def test_edge_case_texts_are_benign_and_long_texts_are_not_truncated(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Kill the process. You may then log in.",
        f"{generate_text(1, 200_000)} You worthless moron.",
    ]
    *benign_rows, toxic_row = collect_sorted_by_id(
        score_toxicity(create_documents_df(spark, texts))
    )
    assert all(row["clauses"] == [] and 0 < row["score"] < 0.01 for row in benign_rows)
    assert toxic_row["score"] > 0.99


def test_learns_toxic_stem_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(seed, 30)} Zorg{seed}a zorg{seed}b." for seed in range(12)
    ]
    toxic_texts += [f"{toxic_texts[0]} Copy{n}." for n in range(20)]
    texts = [*toxic_texts, *(generate_text(seed, 30) for seed in range(100, 400)), None]
    labels = [
        *((n, 1, int(n < len(toxic_texts))) for n in range(len(texts))),
        (None, 1, 1),
        (0, 1, None),
    ]
    docs_df = create_documents_df(spark, texts)
    labels = create_df(spark, LABELS.schema, labels)
    model = fit_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )
    unseen_toxic_row, benign_row = collect_sorted_by_id(
        score_toxicity(
            create_documents_df(spark, ["Zorgish zorgers!", generate_text(0, 30)]),
            model,
        )
    )
    assert unseen_toxic_row["score"] > 0.7
    assert benign_row["score"] < 0.1
    assert fit_toxicity(docs_df, labels.limit(0)) == ToxicityModel()


def test_training_sample_is_bounded_with_duplicate_labeled_ids(spark, monkeypatch):
    sample_sizes = []
    original_fit = toxicity._sparse_fit

    def fit_spy(features, *args):
        sample_sizes.append(len(features))
        return original_fit(features, *args)

    monkeypatch.setattr(toxicity, "_sparse_fit", fit_spy)
    docs_df = create_df(
        spark,
        "doc_id bigint, text string",
        [(seed % 2, generate_text(seed, 10)) for seed in range(600)],
    )
    fit_toxicity(
        docs_df, create_df(spark, LABELS.schema, [(0, 1, 0), (1, 1, 1)]), max_rows=50
    )
    assert 25 < sample_sizes[0] <= 50


def test_classifies_held_out_documents(spark, medium_sample):
    scored_df = toxicity_scores(spark, medium_sample).join(
        LABELS.read(spark, medium_sample), "doc_id", "left"
    )
    confusion_matrix = Counter(
        collect_tuples(scored_df, "held_out", "toxic", "predicted")
    )
    assert sum(
        count for key, count in confusion_matrix.items() if key[0]
    ) == pytest.approx(333, abs=40)
    assert confusion_matrix[True, 1, 1] >= 4 * confusion_matrix[True, 1, 0]
    assert confusion_matrix[True, 0, 0] >= 50 * confusion_matrix[True, 0, 1]
