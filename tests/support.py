"""Helpers for building small inputs and for comparing Spark's results with DuckDB's."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.operators.joins import BROADCAST_LIMIT_SETTING
from featuretide.sources.folders import Folder
from featuretide.sources.inputs import INPUT_TABLES, InputTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable broadcast joins so that every join uses its large-table strategy.
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2025-03-09 if omitted."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-03-09 {text}"
    ).replace(tzinfo=UTC)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema such as 'id bigint, name string'."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_parquet_file(
    data_dir: Path | str, table: InputTable, rows: pa.Table | Iterable[Sequence]
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(table.schema, rows)
    )
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls last."""
    rows = (
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, schema: str, inputs: Sequence[Sequence], expression: Column
) -> list:
    """Evaluate `expression` for each row of `inputs`, preserving input order."""
    indexed_df = create_df(
        spark,
        f"place int, {schema}",
        [(index, *row) for index, row in enumerate(inputs)],
    )
    # The shuffle keeps the optimiser from folding the expression, so it runs as generated code.
    return [
        value
        for _, value in collect_tuples(
            indexed_df.repartition(2).select("place", expression.alias("value"))
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def bytes_scanned(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files."""
    return sum(Folder(df.sparkSession, path).size() for path in df.inputFiles())


def largest_partition_share(spark: SparkSession, df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(
        count["counts"] for count in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


@contextmanager
def settings(spark: SparkSession, chosen: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(
    data_dir: Path | str, sql: str, tables: Iterable[InputTable] = INPUT_TABLES
) -> pa.Table:
    """Run `sql` in DuckDB, registering a view for each of `tables` that exists in `data_dir`."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(table.path(str(data_dir)))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows sorted by their non-float values, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: Path | str, sql: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, sql))
