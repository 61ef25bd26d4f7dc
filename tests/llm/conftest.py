"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from featuretide.llm.tables import DOCUMENTS


@pytest.fixture(scope="session")
def sample_texts(medium_sample: str) -> dict[int, str]:
    """Return the sample corpus texts, keyed by document ID."""
    columns = pq.read_table(
        DOCUMENTS.path(medium_sample), columns=["doc_id", "text"]
    ).to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
