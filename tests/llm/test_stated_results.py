"""Tests for deterministic corpus reports against reference SQL run in DuckDB."""

import pytest

from featuretide.llm import queries, queries_sql
from featuretide.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import append_parquet_file, assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.fixture
def odd_corpus(tmp_path):
    """Write an edge-case corpus and return its data directory.

    It contains duplicated edge-case texts, a near-duplicate chain whose endpoints do not match directly,
    and a benchmark item embedded in documents on either side of the contamination threshold.
    """
    benchmark_item = generate_text(1, 13)
    chain_words = generate_text(2, 140).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        *(" ".join(chain_words[start : start + 100]) for start in (8, 0, 4, 40)),
    ]
    texts += [
        f"{generate_text(count, count)} {benchmark_item.upper()}"
        for count in (247, 248)
    ]
    append_parquet_file(
        tmp_path,
        DOCUMENTS,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    append_parquet_file(
        tmp_path,
        BENCHMARK,
        [
            (9, benchmark_item),
            (10, f"{benchmark_item} More."),
            (11, "A, b!"),
            (12, None),
            (13, "?"),
        ],
    )
    return str(tmp_path)


@pytest.mark.parametrize("corpus", ["medium_sample", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_same_rows(
        query(spark, data_dir),
        run_sql(data_dir, REFERENCE_SQL[query], [DOCUMENTS, BENCHMARK]),
    )
