"""Tests for the streaming jobs across multiple micro-batches, including restarts and batch replays."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from featuretide import FeatureConfig, Windows
from featuretide.functions.instants import shift_timestamp
from featuretide.jobs.click_rate import write_click_rate_report
from featuretide.operators.features import (
    FEATURE_COLUMNS,
    content_branch,
    user_branch,
    compute_window_features,
)
from featuretide.operators.watermarks import with_closed_until
from featuretide.plans import features, ingest_sql, shared_sql, streams, streams_sql
from featuretide.sources import inputs
from featuretide.sources.stored import BUCKET_SIZE_SETTING, KeyedTable
from featuretide.streaming.affinity import AffinityCounts
from featuretide.streaming.events import ArchiveJob
from featuretide.streaming.feature_job import FeatureJob
from featuretide.streaming.open_windows import WindowStateStore
from featuretide.streaming.windows import ClosedWindowJob, epoch_offset
from tests.stated_results import REFERENCE_SQL
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    parse_utc,
    bytes_scanned,
    create_df,
    records,
    run_sql,
    settings,
    sorted_rows,
    collect_tuples,
)

# Maps each job to the input tables it reads incrementally.
STREAMED_TABLES = {
    streams.feature_job_stream: [inputs.EVENT_MESSAGES, inputs.METADATA_MESSAGES],
    streams.feature_job_by_slowest_shard: [
        inputs.EVENT_MESSAGES,
        inputs.METADATA_MESSAGES,
    ],
    streams.stream_user_features_revised: [inputs.USER_EVENTS],
    streams.stream_category_affinity: [inputs.USER_EVENTS, inputs.CONTENT_METADATA],
    streams.affinity_bootstrap_stream: [
        inputs.EVENT_MESSAGES,
        inputs.METADATA_MESSAGES,
    ],
    streams.stream_feature_board: [inputs.FEATURE_MESSAGES],
    streams.stream_ops_metrics: [inputs.USER_EVENTS],
    streams.stream_stall_monitor: [inputs.USER_EVENTS],
    streams.stream_event_archive: [inputs.EVENT_MESSAGES],
    streams.stream_event_retry_filter: [inputs.USER_EVENTS],
    streams.stream_event_enrichment: [inputs.USER_EVENTS],
    streams.stream_baseline_comparison: [inputs.FEATURE_RECORDS],
}


def sort_by_arrival(table):
    return table.sort_by(
        [("arrived_at", "ascending"), (table.column_names[0], "ascending")]
    )


def copy_in_batches(source_dir, data_dir, streamed_tables, steps):
    """Copy the inputs, splitting `streamed_tables` into `steps` batches by arrival order. Yield after each batch."""
    for step in range(steps):
        for table in inputs.INPUT_TABLES:
            rows = pq.read_table(table.path(source_dir))
            if table in streamed_tables:
                rows = sort_by_arrival(rows)
                append_parquet_file(
                    data_dir,
                    table,
                    rows[step * len(rows) // steps : (step + 1) * len(rows) // steps],
                )
            elif step == 0:
                append_parquet_file(data_dir, table, rows)
        yield step


def delete_last_commit(job_dir):
    """Simulate a crash after a micro-batch writes its output but before it is committed to the checkpoint."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def open_window_starts(spark, job_dir, branch):
    state_df = spark.read.format("statestore").load(f"{job_dir}/checkpoint")
    return [
        start
        for (start,) in collect_tuples(
            state_df.select(shift_timestamp("key.window.start", -epoch_offset(branch)))
        )
    ]


def event(event_id, time, event_type="view"):
    return (
        event_id,
        0,
        parse_utc("20:00:00"),
        "u",
        "c",
        event_type,
        1000,
        parse_utc(time),
    )


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_result_is_unaffected_by_batching_and_batch_replay(
    spark, odd_tables, tmp_path, job
):
    data_dir = f"{tmp_path}/data"
    job_dir = f"{tmp_path}/job"
    for step in copy_in_batches(odd_tables, data_dir, STREAMED_TABLES[job], steps=3):
        if step == 2:
            delete_last_commit(job_dir)
        result_df = job(spark, data_dir, job_dir)
    assert_matches_sql(result_df, odd_tables, REFERENCE_SQL[job])
    assert_matches_sql(job(spark, data_dir, job_dir), odd_tables, REFERENCE_SQL[job])


def test_recovers_from_partial_batch_write_without_data_loss_or_duplicates(
    spark, odd_tables, tmp_path
):
    data_dir = f"{tmp_path}/data"
    job_dir = f"{tmp_path}/job"

    def run(job):
        message_streams = (
            table.stream(spark, data_dir)
            for table in STREAMED_TABLES[streams.feature_job_stream]
        )
        job.start(*message_streams).awaitTermination()

    def raise_storage_error(*_args):
        raise OSError("made-up storage failure")

    batches = copy_in_batches(
        odd_tables, data_dir, STREAMED_TABLES[streams.feature_job_stream], steps=2
    )
    next(batches)
    run(FeatureJob(spark, job_dir))
    next(batches)
    failing_job = FeatureJob(spark, job_dir)
    failing_job.affinity.totals.upsert = raise_storage_error
    with pytest.raises(StreamingQueryException, match="made-up storage failure"):
        run(failing_job)

    resumed_job = FeatureJob(spark, job_dir)
    run(resumed_job)
    assert_matches_sql(
        resumed_job.store.final_values().select(*FEATURE_COLUMNS),
        odd_tables,
        streams_sql.STREAMED_FEATURES,
    )
    latest_df = resumed_job.store.latest.read().drop("computed_at")
    assert_matches_sql(latest_df, odd_tables, streams_sql.LATEST_STREAMED_FEATURES)
    quarantined_df = resumed_job.quarantine.read()
    assert quarantined_df.count() == quarantined_df.distinct().count() > 0
    assert collect_tuples(
        resumed_job.store.search(" ann\t").select("entity_id").distinct()
    ) == [("ann",)]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "job",
    [streams.stream_category_affinity, streams.stream_feature_board],
    ids=lambda job: job.__name__,
)
def test_unordered_backlog_is_read_in_bounded_batches(spark, odd_tables, tmp_path, job):
    with settings(spark, {inputs.BATCH_LIMIT_SETTING: "1"}):
        assert_matches_sql(
            job(spark, odd_tables, str(tmp_path)), odd_tables, REFERENCE_SQL[job]
        )
    assert (tmp_path / "checkpoint" / "commits" / "1").exists()


def test_custom_windows_match_batch_results_and_evict_closed_panes(
    spark, odd_tables, tmp_path
):
    minute = timedelta(minutes=1)
    config = FeatureConfig(
        Windows(36 * minute, 18 * minute),
        Windows(16 * minute, 4 * minute),
        1.5 * minute,
    )
    events = sort_by_arrival(pq.read_table(inputs.USER_EVENTS.path(odd_tables)))
    state_store = WindowStateStore(spark, str(tmp_path), config)
    for panes in state_store.panes:
        panes.table.compact_after = 1

    emitted = []
    for start in range(0, len(events), 150):
        emitted += collect_tuples(
            state_store.advance(
                spark.createDataFrame(events[start : start + 150]), f"batch-{start}"
            )
        )

    *_, prev_watermark, last_watermark = (
        watermark
        for (watermark,) in collect_tuples(state_store.progress.read(), "watermark")
    )
    expected_df = compute_window_features(
        with_closed_until(spark.createDataFrame(events), config), config, drop_late=True
    )
    assert sorted(emitted) == collect_tuples(
        expected_df.filter(F.col("window_end") <= last_watermark)
    )
    for panes in state_store.panes:
        (oldest_pane_start,) = collect_tuples(panes.table.read(), "pane_start")[0]
        assert oldest_pane_start + panes.branch.windows.size > prev_watermark


def test_window_is_emitted_once_on_close_then_evicted(spark, tmp_path):
    def run(*new_events):
        append_parquet_file(tmp_path, inputs.USER_EVENTS, new_events)
        job = ClosedWindowJob(spark, f"{tmp_path}/job", user_branch())
        job.start(inputs.USER_EVENTS.stream(spark, str(tmp_path))).awaitTermination()
        return collect_tuples(
            job.records(), "window_start", "feature_name", "feature_value"
        )

    assert run(event(1, "10:05:00"), event(2, "11:00:29.999")) == []
    expected = [
        (parse_utc("10:00:00"), "avg_dwell_time", "1000.00"),
        (parse_utc("10:00:00"), "click_rate", "0.50"),
    ]
    assert run(event(3, "10:45:00", "click"), event(4, "11:00:30")) == expected
    assert run(event(5, "10:50:00", "click")) == expected

    assert open_window_starts(spark, f"{tmp_path}/job", user_branch()) == [
        parse_utc("11:00:00")
    ]


def test_sliding_window_is_emitted_once_across_restarts_then_evicted(spark, tmp_path):
    def run(*new_events):
        append_parquet_file(tmp_path, inputs.USER_EVENTS, new_events)
        windows_df = streams.stream_content_features(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
        return collect_tuples(windows_df, "window_start", "engagement_rate")

    # Spark's built-in watermark would drop all of these events because they predate the Unix epoch.
    day = "1969-07-20"
    first_output = [(parse_utc(f"{day} 09:50:00"), "0.00")]
    assert (
        run(event(1, f"{day} 10:01:00"), event(2, f"{day} 10:05:30", "click"))
        == first_output
    )
    delete_last_commit(f"{tmp_path}/job")
    second_output = run(
        event(3, f"{day} 10:02:00", "like"), event(4, f"{day} 10:15:30", "click")
    )
    assert second_output == [
        *first_output,
        (parse_utc(f"{day} 09:55:00"), "1.00"),
        (parse_utc(f"{day} 10:00:00"), "1.00"),
    ]
    expected_open_starts = [
        parse_utc(f"{day} 10:{minute:02}:00") for minute in (5, 10, 15)
    ]
    assert (
        open_window_starts(spark, f"{tmp_path}/job", content_branch())
        == expected_open_starts
    )


def test_bytes_scanned_by_small_batch_do_not_scale_with_history_size(
    spark, tmp_path, monkeypatch
):
    def spy_scan(table, *args):
        df = original_scan(table, *args)
        scanned_bytes.append(bytes_scanned(df))
        return df

    def run_batch(counts, num_items, batch_label):
        df = spark.range(num_items).select(
            F.md5(F.col("id").cast("string")).alias("content_id")
        )
        df = df.withColumns({"user_id": F.md5("content_id"), "category": F.lit("news")})
        return counts.advance(df, df, batch_label)

    original_scan = KeyedTable._scan_buckets
    scanned_bytes = []
    total_bytes = []
    monkeypatch.setattr(KeyedTable, "_scan_buckets", spy_scan)
    for num_items in (2_000, 40_000):
        counts = AffinityCounts(spark, f"{tmp_path}/{num_items}")
        with settings(spark, {BUCKET_SIZE_SETTING: "100000"}):
            run_batch(counts, num_items, "history")
            run_batch(counts, 1, "first")
            scanned_bytes.clear()
            assert collect_tuples(run_batch(counts, 1, "second"), "affinity") == [(9,)]
        total_bytes.append(sum(scanned_bytes))
    assert total_bytes[1] < 1.5 * total_bytes[0]


def test_job_resumed_from_backfill_is_consistent_with_uninterrupted_run(
    spark, odd_tables, tmp_path
):
    data_dir = f"{tmp_path}/data"
    job_dir = f"{tmp_path}/job"
    batches = copy_in_batches(
        odd_tables, data_dir, STREAMED_TABLES[streams.feature_job_stream], steps=2
    )
    next(batches)
    features.feature_backfill_from_topics(spark, data_dir, job_dir)
    next(batches)
    resumed_df = streams.feature_job_stream(spark, data_dir, job_dir)

    # The backfill includes late events, so it may produce extra windows and different values in the windows it closed.
    uninterrupted_keys = run_sql(
        odd_tables,
        f"SELECT * EXCLUDE (feature_value) FROM ({streams_sql.STREAMED_FEATURES})",
    )
    resumed_keys = sorted_rows(resumed_df.drop("feature_value"))
    assert len(set(resumed_keys)) == len(resumed_keys)
    assert set(resumed_keys) >= set(sorted_rows(uninterrupted_keys))
    job = FeatureJob(spark, job_dir)
    [(backfill_watermark,)] = collect_tuples(
        job.windows.progress.read().filter("batch = 'rebuild'"), "watermark"
    )
    post_backfill_sql = f"SELECT * FROM ({streams_sql.STREAMED_FEATURES}) WHERE window_end > '{backfill_watermark:%F %T}'"
    assert_matches_sql(
        resumed_df.filter(F.col("window_end") > backfill_watermark),
        odd_tables,
        post_backfill_sql,
    )
    latest_sql = f"SELECT * FROM ({streams_sql.LATEST_STREAMED_FEATURES}) WHERE entity_id = 'hot'"
    assert_matches_sql(
        job.store.search("hot").drop("computed_at"), odd_tables, latest_sql
    )


def test_stalled_shard_keeps_windows_open_across_batches(spark, tmp_path):
    state_store = WindowStateStore(
        spark, str(tmp_path), shards=spark.range(2).toDF("shard_no")
    )

    def click_rates_after(event_id, shard_no, time, event_type):
        row = event_id, shard_no, *event(event_id, time, event_type)[2:]
        closed_df = state_store.advance(
            create_df(spark, inputs.USER_EVENTS.schema, [row]), f"batch-{event_id}"
        )
        return collect_tuples(
            closed_df.filter("feature_name = 'click_rate'"),
            "window_start",
            "feature_value",
        )

    assert click_rates_after(1, 0, "12:30:00", "view") == []
    assert click_rates_after(2, 1, "10:45:00", "click") == []
    assert click_rates_after(3, 1, "11:00:30", "view") == [
        (parse_utc("10:00:00"), "1.00")
    ]
    # An event from an unexpected shard cannot reopen the closed hourly window.
    assert click_rates_after(4, 2, "10:50:00", "view") == []
    assert collect_tuples(
        state_store.progress.read(), "batch", "watermark", "user_late_dropped"
    )[-1][1:] == (parse_utc("11:00:00"), 1)


def test_retries_are_deduplicated_without_reading_stored_events(spark, tmp_path):
    def run(*new_events):
        append_parquet_file(tmp_path, inputs.USER_EVENTS, new_events)
        return streams.stream_event_retry_filter(
            spark, str(tmp_path), f"{tmp_path}/job"
        )

    def make_null_event(event_id):
        return event_id, 0, parse_utc("20:00:00"), None, None, None, None, None

    run(
        event(1, "2025-03-01 10:00:00"),
        event(3, "10:00:00"),
        event(2, "10:00:00"),
        make_null_event(4),
    )
    original_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("job/events/*/event_date=*/*.parquet")
    }
    assert len(original_files) == 3
    # Corrupt the files so that the job fails if it reads any stored event.
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    deduplicated_df = run(
        event(5, "10:00:00"), event(6, "10:00:01"), make_null_event(7)
    )
    for path, content in original_files.items():
        path.write_bytes(content)
    assert collect_tuples(deduplicated_df, "event_id") == [(1,), (2,), (4,), (6,)]


def test_batch_jobs_run_on_archive_job_output(spark, odd_tables, tmp_path):
    streams.stream_event_archive(spark, odd_tables, f"{tmp_path}/archive")
    archived_df = ArchiveJob(spark, f"{tmp_path}/archive").events()
    hourly_df = user_branch().values(archived_df)
    assert_matches_sql(
        hourly_df, odd_tables, shared_sql.user_windows(f"({ingest_sql.DECODED_EVENTS})")
    )
    report_df = write_click_rate_report(archived_df, f"{tmp_path}/report").drop(
        "window_label"
    )
    assert collect_tuples(report_df) == collect_tuples(hourly_df, *report_df.columns)


def test_resume_rejects_changed_windows_or_missing_checkpoint(spark, tmp_path):
    def run(job_dir, **config):
        return streams.stream_user_features_revised(
            spark, str(tmp_path), str(job_dir), FeatureConfig(**config)
        )

    append_parquet_file(tmp_path, inputs.USER_EVENTS, [event(1, "10:05:00")])
    run(tmp_path / "job")
    with pytest.raises(
        ValueError, match="started with .*1:00:00 every 1:00:00.* not .*0:30:00"
    ):
        run(tmp_path / "job", user_windows=Windows.tumbling(timedelta(minutes=30)))
    assert run(tmp_path / "job").count() == 1

    shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        run(tmp_path / "copy")


@pytest.mark.parametrize(
    "job",
    [
        streams.feature_job_stream,
        streams.stream_ops_metrics,
        streams.stream_user_features,
    ],
    ids=lambda job: job.__name__,
)
def test_resume_rejects_changed_watermark_delay(spark, tmp_path, job):
    for table in inputs.INPUT_TABLES:
        Path(table.path(str(tmp_path))).mkdir()
    job(spark, str(tmp_path), f"{tmp_path}/job")
    with pytest.raises(ValueError, match="started with .*0:00:30.* not .*0:00:45"):
        job(
            spark,
            str(tmp_path),
            f"{tmp_path}/job",
            FeatureConfig(watermark_delay=timedelta(seconds=45)),
        )


def test_broker_job_publishes_keyed_records_with_wall_clock_timestamps(
    spark, odd_tables
):
    published_df = streams.feature_job_on_broker(spark, odd_tables, steps=3)
    assert (
        published_df.filter(
            F.col("computed_at") < F.current_timestamp() - F.expr("interval 1 hour")
        ).count()
        == 0
    )
    assert (
        published_df.filter(
            ~F.get_json_object("message_key", "$.entity_id").eqNullSafe(
                F.col("entity_id")
            )
        ).count()
        == 0
    )

    # Affinity is independent of wall-clock time, so its final counts match a replay.
    is_affinity = "feature_name is null or feature_name like 'affinity%'"
    grouped = published_df.filter(is_affinity).groupBy("entity_id", "feature_name")
    final_counts_df = grouped.agg(
        F.max(F.col("feature_value").cast("long")).cast("string").alias("feature_value")
    )
    replay_sql = f"SELECT entity_id, feature_name, feature_value FROM ({streams_sql.STREAMED_FEATURES})"
    assert_matches_sql(final_counts_df, odd_tables, f"{replay_sql} WHERE {is_affinity}")

    # Events without a parseable timestamp fall in today's windows, which stay open, and do not close any other window.
    windowed_df = published_df.filter(f"not ({is_affinity})").select(
        "entity_id", "feature_name", "feature_value"
    )
    assert windowed_df.select("feature_name").distinct().count() == 3
    assert_matches_sql(windowed_df, odd_tables, streams_sql.WINDOWS_OF_TIMED_EVENTS)


def test_running_job_records_watermark_lag_and_dropped_late_events(spark, odd_tables):
    progress = sorted(
        records(streams.live_progress_metrics(spark, odd_tables)),
        key=lambda row: row["recorded_at"],
    )
    [expected] = run_sql(odd_tables, streams_sql.FINAL_PROGRESS).to_pylist()
    assert len(progress) >= 2
    assert sum(row["events"] for row in progress) == expected["events"]

    last_progress = progress[-1]
    assert last_progress["watermark"].replace(tzinfo=None) == expected["watermark"]
    assert last_progress["user_late_dropped"] == expected["user_late_dropped"] > 0
    lag = last_progress["recorded_at"] - last_progress["watermark"]
    assert last_progress["watermark_lag_ms"] == pytest.approx(
        lag.total_seconds() * 1000, abs=1
    )
