"""Tests for stored tables and scratch space, including write idempotency and atomicity."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featuretide.sources.stored import (
    BUCKET_SIZE_SETTING,
    AppendTable,
    CounterTable,
    KeyedTable,
    SnapshotTable,
    StreamableTable,
)
from featuretide.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import create_df, get_physical_plan, settings, collect_tuples

SCHEMA = "key string, value bigint"


def rows(spark, *pairs):
    return create_df(spark, SCHEMA, pairs)


def create_key_value_df(spark, num_rows):
    return spark.range(num_rows).select(
        F.col("id").cast("string").alias("key"), F.xxhash64("id").alias("value")
    )


def create_failing_df(spark):
    """Return a DataFrame that fails with a division by zero in the last of four tasks."""
    return spark.range(4).select(
        F.lit("b").alias("key"),
        (F.lit(6) / (3 - F.col("id"))).cast("long").alias("value"),
    )


def test_append_is_idempotent_per_label_across_instances(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).append(rows(spark, ("a", 1)), "first")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_tuples(table.append(rows(spark, ("a", 99)), "first")) == [("a", 1)]
    table.append(rows(spark, ("a", 2)), "second")
    assert collect_tuples(table.read()) == [("a", 1), ("a", 2)]


def test_failed_write_preserves_previous_snapshot_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark), "next")
    assert collect_tuples(SnapshotTable(spark, str(tmp_path)).read()) == [("a", 1)]
    assert (
        collect_tuples(table.replace(rows(spark, ("b", 2)), "next"))
        == collect_tuples(table.read())
        == [("b", 2)]
    )
    assert collect_tuples(table.read(before="next")) == [("a", 1)]


def test_failed_append_stays_invisible_after_later_commits(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    # The v2 committer leaves output files from successful tasks behind when the job fails.
    with settings(
        spark, {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    ), pytest.raises(PySparkException):
        table.append(create_failing_df(spark), "failed")
    assert AppendTable(spark, str(tmp_path), SCHEMA).labels() == set()
    for value in (1, 2):
        table.append(rows(spark, ("a", value)), f"write-{value}")
    reopened = AppendTable(spark, str(tmp_path), SCHEMA)
    assert reopened.labels() == {"write-1", "write-2"}
    assert collect_tuples(reopened.read()) == [("a", 1), ("a", 2)]
    assert collect_tuples(reopened.read("write-2")) == [("a", 2)]


def test_reading_small_key_set_uses_broadcast_join(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(spark, ("a", 1), ("b", 2), (None, 3)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches = table.read(keys_of=rows(spark, ("a", 0), ("a", 0), (None, 0)))
        assert "BroadcastHashJoin" in get_physical_plan(matches)
        assert collect_tuples(matches) == [("a", 1), (None, 3)]


def test_snapshot_cleanup_deletes_only_commits_from_same_instance(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        rows(spark, ("a", 0)), "earlier-run"
    )
    (tmp_path / "notes.txt").write_text("not the table's")
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for value in range(1, 5):
        table.replace(rows(spark, ("a", value)), f"write-{value}")
    assert table.labels() == {"earlier-run", "write-3", "write-4"}
    assert (tmp_path / "notes.txt").exists()


def test_upserts_keep_one_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.upsert(rows(spark, ("kept", 0), (None, 0)), "batch-0")
    for value in range(1, 7):
        table.upsert(rows(spark, ("changed", value), (None, -value)), f"batch-{value}")
        assert collect_tuples(
            table.read(before=f"batch-{value}", keys_of=rows(spark, (None, 0)))
        ) == [(None, 1 - value)]
    assert collect_tuples(table.read()) == [("changed", 6), ("kept", 0), (None, -6)]
    assert "batch-0" not in table.labels()


def test_small_upserts_are_compacted_together_and_lookup_reads_one_bucket(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    with settings(spark, {BUCKET_SIZE_SETTING: "20000"}):
        table.upsert(create_key_value_df(spark, 10_000))
        for value in range(5):
            table.upsert(rows(spark, ("7", value)))
    [large_commit_dir] = tmp_path.glob("commit=0000000001.*")
    assert len(list(large_commit_dir.glob("bucket=*"))) >= 8
    assert (
        sum(large_commit_dir.name in path for path in table.look_up("7").inputFiles())
        == 1
    )
    assert collect_tuples(table.look_up("7")) == [("7", 4)]

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert collect_tuples(
        reopened.read(keys_of=create_key_value_df(spark, 5))
    ) == collect_tuples(create_key_value_df(spark, 5))
    assert reopened.read().count() == 10_000


def test_append_compaction_limits_commit_directory_count(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.compact_after = 4
    for value in range(40):
        table.append(rows(spark, ("a", value)), f"batch-{value}")
    assert len(list(tmp_path.glob("commit=*"))) <= 10
    assert collect_tuples(AppendTable(spark, str(tmp_path), SCHEMA).read()) == [
        ("a", value) for value in range(40)
    ]


def test_counters_accumulate_and_compaction_drops_expired_rows(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path), SCHEMA, ["key"])
    for label in ("first", "second", "second"):
        table.upsert(rows(spark, ("a", 1), ("old", 2), (None, 3)), label)
    assert collect_tuples(table.read()) == [("a", 2), ("old", 4), (None, 6)]
    table.compact(expired=F.col("key") == "old")
    assert collect_tuples(table.read_unmerged()) == [("a", 2), (None, 6)]


def test_stream_ignores_uncommitted_files(spark, tmp_path):
    table = StreamableTable(spark, f"{tmp_path}/table", SCHEMA)
    # The v2 committer leaves output files from successful tasks behind when the job fails.
    with settings(
        spark, {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    ), pytest.raises(PySparkException):
        table.append(create_failing_df(spark), "first")
    table.append(rows(spark, ("a", 1)), "first")

    writer = table.stream().writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/seen", format="parquet"
    ).awaitTermination()
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/seen")) == [("a", 1)]


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert KeyedTable(spark, f"{tmp_path}/none", SCHEMA, ["key"]).read().count() == 0
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, f"{tmp_path}/none").read()


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(rows(spark), "../elsewhere")


def test_scratch_scope_uses_shared_folder_and_cleans_up_on_exit(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    assert shared_dir == Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(shared_dir.iterdir())
    with scratch_scope(spark):
        assert materialize(spark.range(5)).count() == 5
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths
