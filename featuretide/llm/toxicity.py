"""Score text toxicity by matching clauses against a weighted finite-state grammar.

The grammar is fixed (`abuse_grammar`). The abusive terms and their weights are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.llm.abuse_grammar import ALPHABET, CUES, grammar, is_pattern
from featuretide.llm.batches import (
    map_batches,
    map_texts,
    named,
    split_text_batches,
    whole_text,
)
from featuretide.llm.sampling import bounded_sample
from featuretide.llm.words import (
    ByteSet,
    Words,
    code_point_offsets,
    lists_by_row,
    segment_ids,
)
from featuretide.workspace import materialize, scratch_scope

# Common English insults used to seed the lexicon.
SEED_INSULTS = """
    asshole bastard cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum
    stupid worthless
""".split()
# A lexicon term is a whole word, a prefix followed by `STEM_MARK`, or `THREAT`, which matches any threat.
STEM_MARK = "*"
STEM_LENGTHS = (4, 5, 6, 7)
THREAT = "<threat>"

# Weights are in log odds. The untrained model flags texts with two insults, a targeted insult, or an explicit threat.
SEED_LEXICON = dict.fromkeys([THREAT, *SEED_INSULTS], 3.0)
MIN_BIAS = -5.0

LETTERS = ByteSet(rb"[A-Za-z0-9'\x80-\xFF]")
PUNCTUATION = ByteSet(rb'[.!?,;"\n]')
# Normalize Unicode punctuation to ASCII of the same byte length, which preserves offsets.
PUNCTUATION_REPLACEMENTS = {
    "“": ' " ',
    "”": ' " ',
    "„": ' " ',
    "«": ' "',
    "»": '" ',
    "’": "'''",
    "…": "...",
    "¡": "  ",
    "¿": "  ",
}

CLAUSES = "array<struct<start: long, end: long, pattern: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are `bias` plus the sum of grammar weight times word weight over all matches.

    A word's weight is the sum of the weights of all `lexicon` terms that match it.
    """

    lexicon: Mapping[str, float] = field(default_factory=SEED_LEXICON.copy)
    bias: float = MIN_BIAS


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, a toxicity `score` from 0 to 1, and the matched `clauses` that contribute to it.

    Clauses are delimited by punctuation. Each has its code point offsets, highest-weighted pattern, and total match
    weight. The score depends only on the text. Returns one row per input row, including duplicates. Null or empty
    texts get no clauses and the minimum score. Output columns replace `keep` columns of the same name.
    """

    def score_batch(texts: pa.Array) -> list:
        rows, clauses = _TokenizedBatch(texts).clauses(model.lexicon)
        log_odds = model.bias + np.bincount(rows, clauses["weight"], len(texts))
        return [_sigmoid(log_odds), lists_by_row(rows, len(texts), **clauses)]

    return map_texts(
        docs, text_col, keep, f"score double, clauses {CLAUSES}", score_batch
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_terms: int = 2_000,
    min_lift: float = 5.0,
    penalty: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the lexicon on a sample of at most `max_rows` rows of `labels`, where label 0 means clean.

    Candidates are the top `max_terms` words and stems by toxic document frequency, among those `min_lift` times as
    common in toxic texts as in clean ones. Their weights are fitted on the grammar matches by logistic regression
    with an L1 `penalty`. This drops redundant terms, such as benign words in a heavily duplicated toxic text.

    Rows with a null id or label are dropped, and texts are deduplicated. A label applies to all texts with its id,
    but at most `max_rows` texts are used in total. Returns the default model if there are no training rows.
    """
    labels = labels.select(
        named(id_col).alias("id"), (named(label_col).cast("int") != 0).alias("toxic")
    ).dropna()
    texts = docs.select(named(id_col).alias("id"), whole_text(text_col).alias("text"))
    with scratch_scope(docs.sparkSession):
        labelled = texts.join(F.broadcast(bounded_sample(labels, "id", max_rows)), "id")
        sample = bounded_sample(
            materialize(labelled.select("text", "toxic").distinct()), "text", max_rows
        )
        terms = list(
            dict.fromkeys(
                [*SEED_LEXICON, *_candidate_terms(sample, max_terms, min_lift)]
            )
        )
        schema = "uses array<struct<term: int, weight: float>>"
        features = map_texts(
            sample,
            "text",
            ["toxic"],
            schema,
            lambda batch: [_TokenizedBatch(batch).uses(terms)],
        ).toArrow()
    if not features.num_rows:
        return ToxicityModel()
    prior = np.array([SEED_LEXICON.get(term, 0.0) for term in terms])
    weights, bias = _sparse_fit(
        features["uses"].combine_chunks(), features["toxic"].to_numpy(), prior, penalty
    )
    return ToxicityModel(
        {
            term: weight
            for term, weight in zip(terms, weights.round(3).tolist())
            if weight
        },
        bias,
    )


class _TokenizedBatch:
    """Texts tokenized into words and punctuation. `forms` holds each distinct word's normalized form and stems."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        if pc.any(
            pc.match_substring_regex(texts, f"[{''.join(PUNCTUATION_REPLACEMENTS)}]")
        ).as_py():
            for char, replacement in PUNCTUATION_REPLACEMENTS.items():
                texts = pc.replace_substring(texts, char, replacement)
        self.words = Words(texts, LETTERS, PUNCTUATION)
        normalized = pc.utf8_lower(self.words.vocabulary).cast(pa.string())
        normalized = pc.utf8_trim(pc.replace_substring(normalized, "'''", "'"), "'")
        self.forms = [
            normalized,
            *(_stems(normalized, length) for length in STEM_LENGTHS),
        ]
        cue_ids = {
            cue: ALPHABET.index(name)
            for name, cue_words in CUES.items()
            for cue in cue_words.split()
        }
        self._cues = _look_up(normalized, cue_ids | {"\n": cue_ids["."]}, 0)[
            self.words.codes
        ]

    def clauses(self, lexicon: Mapping[str, float]) -> tuple[np.ndarray, dict]:
        """Return the row index of each matched clause and a dict of clause field arrays."""
        words = self.words
        word_weights = sum(_look_up(form, lexicon, 0.0) for form in self.forms)
        positions, patterns, weights = self._matches(word_weights > 0)
        weights *= np.where(
            self._cues[positions],
            lexicon.get(THREAT, 0.0),
            word_weights[words.codes[positions]],
        )

        delimiters = np.flatnonzero(
            np.isin(self._cues, [ALPHABET.index("pause"), ALPHABET.index("stop")])
        )
        bounds = np.sort(np.concatenate([words.bounds, delimiters, delimiters + 1]))
        clause_ids = np.searchsorted(bounds, positions, "right") - 1
        clauses, first_indices, inverse = np.unique(
            clause_ids, return_index=True, return_inverse=True
        )
        top_matches = np.lexsort([-weights, clause_ids])[first_indices]
        rows = self._rows_of(positions[top_matches])
        byte_offsets = np.stack(
            [words.starts[bounds[clauses]], words.ends[bounds[clauses + 1] - 1]]
        )
        start, end = code_point_offsets(self._texts, rows, byte_offsets)
        total = np.bincount(inverse, weights).astype(float)
        return rows, {
            "start": start,
            "end": end,
            "pattern": patterns.take(top_matches),
            "weight": total,
        }

    def uses(self, terms: list[str]) -> pa.ListArray:
        """Return a sparse feature vector per text: the indices of matched `terms` and their summed grammar weights."""
        term_to_id = {term: term_id for term_id, term in enumerate(terms)}
        term_ids = np.array([_look_up(form, term_to_id, -1) for form in self.forms])
        positions, _, weights = self._matches((term_ids >= 0).any(axis=0))
        term_ids = term_ids[:, self.words.codes[positions]]
        is_threat = self._cues[positions] > 0
        term_ids[:, is_threat], term_ids[0, is_threat] = -1, term_to_id[THREAT]
        _, match_indices = np.nonzero(term_ids >= 0)
        pairs = (
            self._rows_of(positions[match_indices]) * len(terms)
            + term_ids[term_ids >= 0]
        )
        pairs, inverse = np.unique(pairs, return_inverse=True)
        total = np.bincount(inverse, weights[match_indices]).astype(np.float32)
        return lists_by_row(
            pairs // len(terms), len(self._texts), term=pairs % len(terms), weight=total
        )

    def _matches(
        self, is_abusive: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return each match's last word index, pattern, and grammar weight."""
        words = self.words
        transitions = grammar()
        abuse = ALPHABET.index("abuse")
        symbols = np.where(
            is_abusive[words.codes] & (self._cues == 0), abuse, self._cues
        )
        # The grammar resets on each line, and lines without an abuse or violence symbol cannot match.
        bounds = np.sort(
            np.concatenate(
                [words.bounds, np.flatnonzero(words.data[words.starts] == ord("\n"))]
            )
        )
        triggers = np.flatnonzero(
            (symbols == abuse) | (symbols == ALPHABET.index("violence"))
        )
        matches = []
        for line in np.unique(np.searchsorted(bounds, triggers, "right") - 1):
            state = 0
            for position, symbol in enumerate(
                symbols[bounds[line] : bounds[line + 1]].tolist(), bounds[line]
            ):
                state, output, weight = transitions[state][symbol]
                if symbol and is_pattern(output):
                    matches.append((position, output, weight))
        positions, patterns, weights = zip(*matches) if matches else ((), (), ())
        return (
            np.array(positions, np.int64),
            pa.array(patterns, pa.string()),
            np.array(weights, float),
        )

    def _rows_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, places, "right") - 1


def _stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _look_up(terms: pa.Array, table: Mapping[str, float], default: float) -> np.ndarray:
    indices = pc.index_in(terms, pa.array(list(table), pa.string())).fill_null(
        len(table)
    )
    return np.array([*table.values(), default])[indices.to_numpy()]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's clean and toxic document frequencies per batch."""
    for batch in split_text_batches(batches):
        tokenized = _TokenizedBatch(batch.column("text"))
        is_toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        rows = segment_ids(tokenized.words.bounds)
        for form in tokenized.forms:
            terms = form.fill_null("").dictionary_encode()
            pairs = np.sort(
                terms.indices.to_numpy().astype(np.int64)[tokenized.words.codes]
                * len(batch)
                + rows
            )
            term, row = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(batch))
            clean, toxic = (
                np.bincount(
                    2 * term + is_toxic[row], minlength=2 * len(terms.dictionary)
                )
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "clean": clean, "toxic": toxic}
            )


def _candidate_terms(sample: DataFrame, max_terms: int, min_lift: float) -> list[str]:
    class_sizes = dict(sample.groupBy("toxic").count().collect())
    counts = map_batches(
        sample, _count_terms, "term string, clean long, toxic long"
    ).filter("term != ''")
    counts = counts.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    high_lift = F.col("toxic") * class_sizes.get(False, 0) > min_lift * (
        F.col("clean") + 1
    ) * class_sizes.get(True, 0)
    top_terms = (
        counts.filter(high_lift & (F.col("toxic") > 1))
        .orderBy(F.desc("toxic"), "clean", "term")
        .take(max_terms)
    )
    # Sort the most specific terms first, since the optimizer breaks ties by position.
    return sorted(
        (row.term for row in top_terms),
        key=lambda term: (term.endswith(STEM_MARK), -len(term), term),
    )


def _sparse_fit(
    uses: pa.ListArray, toxic: np.ndarray, prior: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by greedy coordinate descent, with L1 `penalty` on deviation from `prior`."""
    rows = segment_ids(uses.offsets.to_numpy())
    terms, values = (np.array(column) for column in uses.flatten().flatten())
    weights, bias = prior.copy(), MIN_BIAS
    for _ in range(10 * len(weights)):
        scores = _sigmoid(bias + np.bincount(rows, values * weights[terms], len(toxic)))
        # Use the scaled residual as a lower bound on the curvature to keep steps from overshooting.
        residuals = scores - toxic
        hessians = np.maximum(scores * (1 - scores), np.abs(residuals) / 4)
        bias = max(bias - residuals.sum() / (hessians.sum() + 1), MIN_BIAS)

        gradients = np.bincount(terms, values * residuals[rows], len(weights))
        curvatures = (
            np.bincount(terms, values**2 * hessians[rows], len(weights)) + penalty / 2
        )
        deviations = weights - gradients / curvatures - prior
        proposed = np.maximum(
            prior
            + np.sign(deviations)
            * np.maximum(np.abs(deviations) - penalty / curvatures, 0),
            0,
        )
        steps = proposed - weights
        loss_deltas = steps * (gradients + steps * curvatures / 2) + penalty * (
            np.abs(proposed - prior) - np.abs(weights - prior)
        )
        best = loss_deltas.round(6).argmin()
        if loss_deltas[best] > -1e-3:
            break
        weights[best] = proposed[best]
    return weights, round(float(bias), 3)
