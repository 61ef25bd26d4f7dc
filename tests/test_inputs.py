"""Tests for locating and reading the input tables."""

import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from featuretide.plans import features, streams
from featuretide.sources import inputs
from tests.support import (
    append_parquet_file,
    parse_utc,
    largest_partition_share,
    get_physical_plan,
    collect_tuples,
)


def write_json_lines(data_dir, table, rows):
    (data_dir / f"{table.name}.json").write_text("\n".join(map(json.dumps, rows)))


def test_reads_daily_dump_from_json_lines(spark, tmp_path):
    times = {"view": "2025-03-09T10:05:00Z", "click": "2025-03-09T12:45:00+02:00"}
    dump_rows = [
        {"user_id": "u", "event_type": event_type, "event_ts": time}
        for event_type, time in times.items()
    ]
    write_json_lines(tmp_path, inputs.DAILY_DUMP, dump_rows)
    report_df = features.batch_click_rate(spark, str(tmp_path))
    assert collect_tuples(report_df, "window_label", "click_rate") == [
        ("10:00:00 - 11:00:00", "0.50")
    ]


def test_streams_json_lines_and_parses_timestamps_as_utc(spark, tmp_path):
    event = {
        "event_id": 1,
        "arrived_at": "2025-03-09T10:06:00Z",
        "user_id": "u",
        "event_time": "2025-03-09T10:05:00",
    }
    write_json_lines(tmp_path, inputs.USER_EVENTS, [event])
    windows_df = streams.stream_user_features_revised(spark, str(tmp_path))
    assert collect_tuples(windows_df, "window_start", "total_events") == [
        (parse_utc("10:00:00"), 1)
    ]


def test_read_fails_on_schema_mismatch(spark, tmp_path):
    write_json_lines(tmp_path, inputs.LOOKUP_REQUESTS, [{"request_id": "first"}])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        inputs.LOOKUP_REQUESTS.read(spark, str(tmp_path)).collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table user_events"):
        features.user_features_tumbling(spark, str(tmp_path))


def test_single_small_message_file_is_partitioned_across_cores(spark, tmp_path):
    # Use random synthetic payloads so that they do not compress.
    append_parquet_file(
        tmp_path,
        inputs.FEATURE_MESSAGES,
        [(n, parse_utc("10:00:00"), uuid.uuid4().hex) for n in range(30_000)],
    )
    messages_df = inputs.FEATURE_MESSAGES.read(spark, str(tmp_path))
    assert largest_partition_share(spark, messages_df) < 0.3
    assert messages_df.count() == 30_000


def test_query_uses_column_pruning_filter_pushdown_and_partial_aggregation(
    spark, odd_tables
):
    plan = get_physical_plan(features.user_features_tumbling(spark, odd_tables))
    assert (
        "ReadSchema: struct<user_id:string,event_type:string,dwell_time_ms:bigint,event_time:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_time)]" in plan
    assert plan.count("hashpartitioning") == 1
    assert "partial_count" in plan
