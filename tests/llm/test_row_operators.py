"""Shared contract tests for operators that return one output row per input row."""

import numpy as np
import pyarrow as pa
import pytest

from featuretide.llm.batches import split_text_batches
from featuretide.llm.decontamination import find_contamination
from featuretide.llm.language import LanguageModel, identify_languages
from featuretide.llm.lattice import PieceTrie
from featuretide.llm.quality import clean_lines
from featuretide.llm.sampling import bounded_sample
from featuretide.llm.secret_scan import find_secrets, fit_secret_tagger
from featuretide.llm.tables import BENCHMARK
from featuretide.llm.token_counts import count_tokens
from featuretide.llm.toxicity import score_toxicity
from featuretide.llm.vocabularies import PIECE_MODEL, tokenizer_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, get_physical_plan, records, collect_tuples

# Maps each operator to a factory for its required arguments, other than the documents DataFrame.
OPERATORS = {
    clean_lines: lambda spark: [],
    score_toxicity: lambda spark: [],
    count_tokens: lambda spark: [tokenizer_path(PIECE_MODEL)],
    find_contamination: lambda spark: [
        with_conflicting_columns(
            create_df(spark, BENCHMARK.schema, [(1, "some words")])
        )
    ],
    find_secrets: lambda spark: [
        fit_secret_tagger(create_df(spark, "text string", []), examples=50)
    ],
    identify_languages: lambda spark: [
        LanguageModel(("xx",), np.zeros(1), np.full((256, 1), -5.0), PieceTrie([]))
    ],
}


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_handles_duplicates_nulls_invalid_utf8_conflicting_columns_and_empty_input(
    spark, operator
):
    # The last text is deliberately invalid UTF-8.
    rows = [
        (1, b"some words".hex()),
        (1, b"some words".hex()),
        (None, None),
        (2, "61ff20c3"),
    ]
    docs_df = create_df(spark, "key int, body string", rows).selectExpr(
        "key", "string(unhex(body)) AS body"
    )
    docs_df, args = with_conflicting_columns(docs_df), OPERATORS[operator](spark)
    passthrough_cols = [name for name in docs_df.columns if name != "body"]
    result_df = operator(docs_df, *args, text_col="body", keep=passthrough_cols)

    first_row, duplicate_row, *other_rows = records(result_df)
    assert first_row == duplicate_row
    assert [row["key"] for row in other_rows] == [None, 2]
    assert first_row["a.b"] == first_row["odd `name`"] == first_row["c0"] == "extra"
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert "Exchange" not in get_physical_plan(result_df)
    assert operator(docs_df.limit(0), *args, text_col="body", keep=[]).count() == 0


def test_splits_batches_by_size_at_row_boundaries():
    batch = pa.record_batch({"text": ["aaaa", "bbbb", "cc", "d" * 50, "", "e"]})
    assert [
        len(sub_batch) for sub_batch in split_text_batches([batch, batch[:0]], limit=10)
    ] == [3, 1, 2]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        collect_tuples(
            bounded_sample(spark.range(5000, numPartitions=count), "id", 200)
        )
        for count in (1, 7)
    )
    assert single_partition_sample == multi_partition_sample
    assert 150 < len(single_partition_sample) <= 200
