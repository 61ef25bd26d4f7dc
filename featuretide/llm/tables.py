"""Definitions of the corpus input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuretide.sources.folders import Folder
from featuretide.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")

# Typical Parquet row group size (row groups are not splittable), and the minimum input size that justifies a task.
_ROW_GROUP_BYTES = 128 * 1024**2
_BYTES_PER_TASK = 1024**2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file that would otherwise be processed by one task."""
    docs = DOCUMENTS.read(spark, data_dir)
    source = Folder(spark, DOCUMENTS.path(data_dir))
    if (
        source.is_file()
        and 2 * _BYTES_PER_TASK <= (size := source.size()) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(
            min(spark.sparkContext.defaultParallelism, size // _BYTES_PER_TASK),
            "doc_id",
        )
    return docs
