"""End-to-end tests for the corpus pipeline. The documents and the embedded credential are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from featuretide.llm.tables import BENCHMARK, DOCUMENTS
from featuretide.llm.vocabularies import BYTE_LEVEL_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import append_parquet_file, create_df, records, collect_tuples

BENCHMARK_ITEM = generate_text(99, 20)
TEXTS = {
    1: f"{generate_text(1, 200)}\nNews | Sport | Weather | Shop",
    2: f"{generate_text(1, 200)} One more sentence.",
    3: "Too short.",
    4: None,
    5: generate_text(5).replace(" ", " | "),
    6: f"{generate_text(6)} {BENCHMARK_ITEM}",
    7: f"{generate_text(7)} Use password=hunter2hunter2 here.",
    8: f"{generate_text(8, 3000)} {BENCHMARK_ITEM}",
    None: generate_text(9),
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    append_parquet_file(tmp_path, BENCHMARK, [(1, BENCHMARK_ITEM)])
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS.items()]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS.schema, [*rows, rows[6]])
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter("n_chars != length(text)").count() == 0
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage[:4] == [
        [1, 2, 6, 7, 7, 8, None],
        [1, 6, 7, 8, None],
        [1, 7, 8, None],
        [1, 7, 8, None],
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL_TOKENIZER))
    tokens_by_doc = {}
    for piece in sorted(records(docs_df), key=lambda piece: piece["piece"]):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        1: generate_text(1, 200),
        7: TEXTS[7].replace("hunter2hunter2", "[REDACTED]"),
        8: TEXTS[8],
        None: TEXTS[None],
    }


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_contaminated, corpus_pipeline.hide_secrets]
)
def test_standalone_stage_preserves_null_empty_and_edge_case_texts(
    spark, tmp_path, stage
):
    append_parquet_file(tmp_path, BENCHMARK, [(1, BENCHMARK_ITEM), (None, None)])
    rows = [
        (n, text, None, None, None if text is None else len(text))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = create_df(spark, DOCUMENTS.schema, rows)
    assert collect_sorted_by_id(
        stage(spark, docs_df, str(tmp_path))
    ) == collect_sorted_by_id(docs_df)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        append_parquet_file(tmp_path, table, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 0
