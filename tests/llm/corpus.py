"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, records

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "\x00",
    "no\xa0break\u2003and\u3000wide  \xa0 \u2028 spaces\x85 \n",
    "É é ß İ ǅ ﬁ ①  K",
    "日本語の文章には空白がありません。",
    "🙂👩‍👩‍👧 \U0010ffff",
    "<s> </s> <unk> <|endoftext|> ▁marked▁",
    "it's  they'll\r\n\r\n   indented\n",
    "x" * 3000,
    " " * 700,
    "ab " * 900,
]
# Names that collide with the operators' output or internal columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "c0",
    "row",
    "kept",
    "score",
    "spans",
    "n_words",
    "n_tokens",
    "piece",
    "length",
    "offset",
    "component_id",
    "host",
    "verdict",
    "license",
    "a.b",
    "odd `name`",
)


def words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate a single line of `n_words` random words, grouped into ten-word sentences."""
    tokens = words(Random(seed), n_words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return sorted(records(df), key=lambda row: (row[id_col] is None, row[id_col]))
