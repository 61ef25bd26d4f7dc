"""Tests for processing a backlog in chunks by arrival time."""

import pytest
from pyspark.sql import functions as F

from featuretide.models.logistic import LogisticModel
from featuretide.plans import streams, streams_sql
from featuretide.streaming.backlog import CHUNK_PARTITIONS_SETTING, BacklogProcessor
from tests.stated_results import REFERENCE_SQL
from tests.support import assert_matches_sql, settings, collect_tuples


@pytest.mark.parametrize(
    ("before", "after", "labels"),
    [("2", "100", ["b-0", "b-1", "b-1", "b-2"]), ("100", "2", ["b", "b"])],
    ids=["begun in stretches", "begun whole"],
)
def test_restart_retries_only_unfinished_chunks_despite_config_change(
    spark, tmp_path, before, after, labels
):
    batch_df = spark.range(90, numPartitions=6).withColumn(
        "arrived_at", F.timestamp_seconds(F.col("id") % 9)
    )
    calls, processed_rows = [], []

    def process_chunk(df, label):
        calls.append(label)
        if label in ("b", "b-1") and calls.count(label) == 1:
            raise OSError("made-up storage failure")
        processed_rows.extend(collect_tuples(df, "arrived_at", "id"))

    def run_backlog(partition_limit):
        with settings(spark, {CHUNK_PARTITIONS_SETTING: partition_limit}):
            BacklogProcessor(
                spark, str(tmp_path), F.col("arrived_at"), process_chunk
            ).work_through(batch_df, "b")

    with pytest.raises(OSError, match="made-up"):
        run_backlog(before)
    run_backlog(after)
    assert calls == labels
    assert processed_rows == collect_tuples(batch_df, "arrived_at", "id")


@pytest.mark.parametrize(
    "job",
    [
        streams.feature_job_stream,
        streams.stream_ops_metrics,
        streams.stream_stall_monitor,
        streams.stream_point_lookup,
    ],
    ids=lambda job: job.__name__,
)
def test_chunking_preserves_results_and_removes_staged_files(
    spark, odd_tables, tmp_path, job
):
    with settings(spark, {CHUNK_PARTITIONS_SETTING: "1"}):
        assert_matches_sql(
            job(spark, odd_tables, str(tmp_path)), odd_tables, REFERENCE_SQL[job]
        )
    assert (tmp_path / "backlog" / "batch-0" / "done-1").exists()
    assert list(tmp_path.glob("backlog/**/*.parquet")) == []


def test_chunking_preserves_live_scoring_inputs(spark, odd_tables, tmp_path):
    LogisticModel().save(spark, f"{tmp_path}/model")
    with settings(spark, {CHUNK_PARTITIONS_SETTING: "1"}):
        scores_df = streams.stream_click_scoring(
            spark, odd_tables, f"{tmp_path}/job", model_dir=f"{tmp_path}/model"
        )
    assert_matches_sql(
        scores_df.drop("probability"), odd_tables, streams_sql.LIVE_CLICK_INPUTS
    )
    assert (tmp_path / "job" / "backlog" / "batch-0" / "done-1").exists()
