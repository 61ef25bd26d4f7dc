"""Tests for the serving and monitoring jobs: point lookups, the stall monitor and live scoring."""

import time
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featuretide.models.logistic import LogisticModel
from featuretide.plans import streams, streams_sql
from featuretide.plans.models import DEFAULT_CUTOFF
from featuretide.sources import inputs
from featuretide.sources.stored import BUCKET_SIZE_SETTING
from featuretide.streaming import stall_monitor
from featuretide.streaming.point_lookup import PointLookupJob
from featuretide.streaming.stall_monitor import StallMonitorJob
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    parse_utc,
    records,
    settings,
    collect_tuples,
)
from tests.test_streaming import copy_in_batches, delete_last_commit


def test_point_lookup_matches_sql_when_timestamp_spans_batches(
    spark, odd_tables, tmp_path
):
    data_dir = f"{tmp_path}/data"
    job_dir = f"{tmp_path}/job"
    hot_timestamp = parse_utc("23:00:30")
    for is_first_batch in (True, False):
        for table, time_col in (
            (inputs.FEATURE_RECORDS, "arrived_at"),
            (inputs.LOOKUP_REQUESTS, "requested_at"),
        ):
            rows = pq.read_table(table.path(odd_tables)).sort_by(time_col)
            split_index = int(
                np.median(np.flatnonzero(pc.equal(rows[time_col], hot_timestamp)))
            )
            append_parquet_file(
                data_dir,
                table,
                rows[:split_index] if is_first_batch else rows[split_index:],
            )
        if not is_first_batch:
            delete_last_commit(job_dir)
        with settings(spark, {BUCKET_SIZE_SETTING: "500"}):
            responses = streams.stream_point_lookup(spark, data_dir, job_dir)
    assert_matches_sql(responses, odd_tables, streams_sql.LOOKUP_RESPONSES)

    job = PointLookupJob(spark, job_dir)
    matches = job.search("\tann ")
    assert (
        collect_tuples(matches)
        == collect_tuples(job.latest.read().filter("entity_id = 'ann'"))
        != []
    )
    assert len(matches.inputFiles()) <= 2 < len(job.latest.read().inputFiles())


def test_empty_polls_report_increasing_lag_across_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stall_monitor, "POLLS_PER_STRETCH", 2)
    batches = [
        [(0, "10:00:00.5", "10:00:00"), (1, "10:00:02", "09:59:59")],
        [(0, "10:00:09", "10:00:08")],
    ]
    for batch in batches:
        rows = [
            (
                0,
                shard,
                parse_utc(arrived_at),
                "u",
                "c",
                "view",
                1,
                parse_utc(event_time),
            )
            for shard, arrived_at, event_time in batch
        ]
        append_parquet_file(tmp_path, inputs.USER_EVENTS, rows)
        polls = streams.stream_stall_monitor(spark, str(tmp_path), f"{tmp_path}/job")
    assert collect_tuples(polls) == [
        (parse_utc("10:00:02"), 1, 1500, None, 0),
        (parse_utc("10:00:04"), 1, 2000, parse_utc("09:59:29"), 35_000),
        (parse_utc("10:00:06"), 0, 4000, parse_utc("09:59:29"), 37_000),
        (parse_utc("10:00:08"), 0, 6000, parse_utc("09:59:29"), 39_000),
        (parse_utc("10:00:10"), 1, 1000, parse_utc("09:59:29"), 41_000),
    ]


def test_wall_clock_lag_increases_while_stream_is_idle(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        inputs.USER_EVENTS,
        [(1, 0, parse_utc("10:00:00"), "u", "c", "view", 1, parse_utc("10:00:00"))],
    )
    job = StallMonitorJob(
        spark, f"{tmp_path}/job", interval=timedelta(seconds=1), real_clock=True
    )
    query = job.start(inputs.USER_EVENTS.stream(spark, str(tmp_path)))
    deadline = time.monotonic() + 120
    try:
        while job.metrics.read().count() < 3 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    polls = sorted(records(job.metrics.read()), key=lambda poll: poll["polled_at"])
    assert [poll["new_events"] for poll in polls[:3]] == [1, 0, 0]
    assert set(np.diff([poll["watermark_lag_ms"] for poll in polls])) == {2000}


def test_scoring_is_independent_of_batching_and_rejects_model_change(
    spark, odd_tables, tmp_path
):
    def run_scoring():
        return streams.stream_click_scoring(
            spark, f"{tmp_path}/data", f"{tmp_path}/job", model_dir=f"{tmp_path}/model"
        )

    LogisticModel(-1.0, {"affinity_level": 0.5}).save(spark, f"{tmp_path}/model")
    for step in copy_in_batches(
        odd_tables, f"{tmp_path}/data", [inputs.USER_EVENTS], steps=2
    ):
        if step:
            delete_last_commit(f"{tmp_path}/job")
        scores = run_scoring()
    assert_matches_sql(
        scores.drop("probability"), odd_tables, streams_sql.LIVE_CLICK_INPUTS
    )
    for affinity, probability in collect_tuples(scores, "affinity", "probability"):
        assert probability == pytest.approx(
            1 / (1 + np.exp(1 - 0.5 * np.log1p(affinity or 0)))
        )

    LogisticModel().save(spark, f"{tmp_path}/model")
    with pytest.raises(ValueError, match="was started with"):
        run_scoring()


def test_live_scores_beat_click_rate_baseline(spark, medium_sample):
    scores = streams.stream_click_scoring(spark, medium_sample)
    assert_matches_sql(
        scores.drop("probability"), medium_sample, streams_sql.LIVE_CLICK_INPUTS
    )
    events = inputs.USER_EVENTS.read(spark, medium_sample).withColumn(
        "clicked", F.expr("int(event_type <=> 'click')")
    )
    [(click_rate,)] = (
        events.filter(F.col("event_time") < DEFAULT_CUTOFF)
        .agg(F.avg("clicked"))
        .collect()
    )
    clicked, probability = np.array(
        collect_tuples(scores.join(events, "event_id"), "clicked", "probability")
    ).T
    model_log_likelihood, baseline_log_likelihood = (
        np.log(np.where(clicked, p, 1 - p)).mean() for p in (probability, click_rate)
    )
    assert model_log_likelihood > baseline_log_likelihood
