"""Apply vectorized functions to a DataFrame's text column in Arrow batches of a few megabytes."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import featuretide
from featuretide.sources.folders import Folder
from featuretide.workspace import new_scratch_path

# Target bytes of text per batch. A task's working memory is a small multiple of this, plus its longest text.
BATCH_BYTES = 4 * 1024**2

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and sanitizing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    fields: str,
    compute: Callable[..., Sequence[Any]],
    extra_inputs: Sequence[Column] = (),
) -> DataFrame:
    """Map each row of `docs` to the `keep` columns followed by the computed `fields`, without a shuffle.

    `compute` takes an Arrow array of texts plus one array per column in `extra_inputs`, and returns one array per
    field. A computed field replaces a `keep` column of the same name.
    """
    result_schema = StructType.fromDDL(fields)
    result_names = {name.lower() for name in result_schema.names}
    passthrough_cols = [
        named(name) for name in keep if name.lower() not in result_names
    ]
    schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in [*docs.select(*passthrough_cols).schema, *result_schema]
        ]
    )
    n_args = 1 + len(extra_inputs)
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            results = map(_as_arrow, compute(*batch.columns[:n_args]), result_types)
            yield pa.record_batch([*batch.columns[n_args:], *results], schema.names)

    inputs = [whole_text(text_col), *extra_inputs, *passthrough_cols]
    return map_batches(
        docs.select(*(column.alias(f"c{i}") for i, column in enumerate(inputs))),
        process_batches,
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this library so executors do not need it installed."""

    def run_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in func(batches):
            yield batch
            # Workers are reused, so Arrow's memory pool would otherwise retain its peak allocation across tasks.
            pa.default_memory_pool().release_unused()

    _distribute_library(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `limit` bytes of text, which must be the first column."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).to_numpy().astype(np.int64)
        _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _as_arrow(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to executors once per application, unless Spark already distributed it as an archive."""
    context = spark.sparkContext
    package_dir = Path(featuretide.__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = new_scratch_path(spark, "library")
    Folder(spark, folder).create_until_exit()
    path = f"{folder}/featuretide-{uuid.uuid4().hex}.zip"
    Folder(spark, path).write_bytes(zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)
