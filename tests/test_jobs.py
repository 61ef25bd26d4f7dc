"""Tests for batch jobs that write tables: idempotency, resumption and quarantined rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from featuretide.jobs.catalogue import ContentLookup
from featuretide.jobs.click_rate import NightlyClickRates
from featuretide.jobs.ingest import write_landing_zone
from featuretide.jobs.panes import ContentPanes
from featuretide.jobs.store_upkeep import LatestValues
from featuretide.operators.decoding import decode_events, decode_features
from featuretide.operators.features import (
    FEATURE_COLUMNS,
    FEATURE_KEY,
    compute_window_features,
)
from featuretide.operators.watermarks import with_closed_until
from featuretide.plans import catalogue, features, features_sql, store
from featuretide.sources import inputs
from featuretide.sources.stored import SnapshotTable
from featuretide.sources.topics import Topics
from tests.stated_results import REFERENCE_SQL
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    parse_utc,
    create_df,
    collect_tuples,
)

RERUN_JOBS = [
    features.feature_backfill,
    features.click_rate_nightly_merge,
    features.content_features_pane_merge,
    catalogue.publish_content_metadata,
    catalogue.metadata_upsert,
    store.feature_store_upsert,
    store.feature_records_json,
    store.feature_vectors_export,
]


@pytest.mark.parametrize("job", RERUN_JOBS, ids=lambda job: job.__name__)
def test_rerun_with_same_output_dir_is_idempotent(spark, odd_tables, tmp_path, job):
    job(spark, odd_tables, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_tables, str(tmp_path)), odd_tables, REFERENCE_SQL[job]
    )


def test_nightly_merge_resumes_from_first_unmerged_dump(spark, odd_tables, tmp_path):
    dumps_df = inputs.DAILY_DUMP.read(spark, odd_tables)
    NightlyClickRates(spark, str(tmp_path)).merge(
        dumps_df.filter(F.col("dump_date") <= date(2025, 3, 9))
    )
    resumed_job = NightlyClickRates(spark, str(tmp_path))
    resumed_job.merge(dumps_df)

    assert_matches_sql(
        resumed_job.changes(), odd_tables, features_sql.NIGHTLY_CLICK_RATE_CHANGES
    )
    report_df = features.batch_click_rate(spark, odd_tables).drop("window_label")
    assert_same_rows(resumed_job.table.read().select(*report_df.columns), report_df)


def test_day_loaded_in_two_increments_matches_batch(spark, tmp_path):
    for event_id, event_type in enumerate(["view", "click"]):
        append_parquet_file(
            tmp_path,
            inputs.USER_EVENTS,
            [
                (
                    event_id,
                    0,
                    parse_utc("10:00:00"),
                    "u",
                    "c",
                    "view",
                    1,
                    parse_utc("10:00:00"),
                )
            ],
        )
        append_parquet_file(
            tmp_path,
            inputs.DAILY_DUMP,
            [("u", event_type, "2025-03-09T10:00:00Z", date(2025, 3, 9))],
        )
        windows_df = features.content_features_pane_merge(
            spark, str(tmp_path), f"{tmp_path}/panes"
        )
        rates_df = features.click_rate_nightly_merge(
            spark, str(tmp_path), f"{tmp_path}/rates"
        )
    assert collect_tuples(windows_df, "loads", "views") == [(1, 2)] * 3
    assert collect_tuples(rates_df, "total_events", "click_rate", "change_kind") == [
        (2, "0.50", "insert")
    ]

    with pytest.raises(ValueError, match="2025-03-09 lacks rows"):
        NightlyClickRates(spark, f"{tmp_path}/rates").merge(
            inputs.DAILY_DUMP.read(spark, str(tmp_path)).limit(1)
        )


def test_out_of_order_dump_is_merged_in_date_order_after_failure(spark, tmp_path):
    def create_dump_df(day, event_type):
        return create_df(
            spark,
            inputs.DAILY_DUMP.schema,
            [("u", event_type, "2025-03-09T10:00:00Z", date(2025, 3, day))],
        )

    def upsert_with_failure(df, label):
        if label.startswith("2025-03-10"):
            raise OSError("made-up storage failure")
        job.table.upsert(df, label)

    job = NightlyClickRates(spark, str(tmp_path))
    failing_job = NightlyClickRates(spark, str(tmp_path))
    job.merge(create_dump_df(10, "click"))
    failing_job.table.upsert = upsert_with_failure
    with pytest.raises(OSError, match="made-up"):
        failing_job.merge(create_dump_df(9, "view"))
    job.merge(create_dump_df(9, "view"))
    assert collect_tuples(
        job.changes(), "dump_date", "total_events", "click_rate", "change_kind"
    ) == [
        (date(2025, 3, 9), 1, "0.00", "insert"),
        (date(2025, 3, 10), 2, "0.50", "update"),
    ]
    assert collect_tuples(job.table.read(), "total_events", "click_rate") == [
        (2, "0.50")
    ]


def test_nightly_merge_handles_extreme_dump_dates(spark, tmp_path):
    days = [date(1, 1, 3), date(1582, 10, 10), date(2025, 3, 9), date(9999, 12, 28)]
    append_parquet_file(
        tmp_path,
        inputs.DAILY_DUMP,
        [("u", "click", "2025-03-09T10:00:00Z", day) for day in days],
    )
    changes_df = features.click_rate_nightly_merge(spark, str(tmp_path))
    assert collect_tuples(changes_df, "dump_date", "clicks") == list(
        zip(days, [1, 2, 3, 4])
    )


def test_republishing_catalogue_sends_only_new_versions(spark, tmp_path):
    for version_id in (1, 2):
        append_parquet_file(
            tmp_path,
            inputs.CONTENT_METADATA,
            [(version_id, parse_utc("10:00:00"), "c", "news", "k", None)],
        )
        messages_df = catalogue.publish_content_metadata(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    assert collect_tuples(messages_df, "version_id") == [(1,), (2,)]


def test_pane_compaction_between_loads_preserves_windows(spark, odd_tables, tmp_path):
    events_df = inputs.USER_EVENTS.read(spark, odd_tables)
    panes = ContentPanes(spark, str(tmp_path))
    panes.load(events_df.filter(F.col("arrived_at") < parse_utc("2025-03-10 00:00:00")))
    panes.table.compact()
    panes.load(events_df)
    panes.table.compact()
    assert_matches_sql(panes.windows(), odd_tables, features_sql.WINDOWS_FROM_PANES)


def test_corrections_reconcile_stream_with_batch(spark, odd_tables):
    def collect_by_window(df):
        return {row[:-1]: row[-1] for row in collect_tuples(df, *FEATURE_COLUMNS)}

    events_df = inputs.USER_EVENTS.read(spark, odd_tables)
    batch_values = collect_by_window(compute_window_features(events_df))
    stream_values = collect_by_window(
        compute_window_features(with_closed_until(events_df), drop_late=True)
    )
    corrections = collect_by_window(features.late_event_corrections(spark, odd_tables))
    assert stream_values != stream_values | corrections == batch_values


def test_correction_is_published_once_and_only_for_latest_closed_window(
    spark, tmp_path
):
    on_time = [
        ("open", "10:05:00"),
        ("moved on", "10:06:00"),
        ("moved on", "11:05:00"),
        ("open", "12:10:00"),
    ]
    late = [(user, "10:45:00") for user in ("open", "moved on", "gone")]
    arrivals = [
        *((user, "view", time) for user, time in on_time),
        *((user, "click", time) for user, time in late),
    ]
    rows = [
        (n, 0, parse_utc("13:00:00"), user, None, event_type, 5, parse_utc(time))
        for n, (user, event_type, time) in enumerate(arrivals)
    ]
    append_parquet_file(tmp_path, inputs.USER_EVENTS, rows)
    for _ in range(2):
        corrections_df = features.late_event_corrections(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    changed = set(collect_tuples(corrections_df, "entity_id", "stream_value"))
    assert changed == {("open", "0.00"), ("moved on", "0.00"), ("gone", None)}

    topic = Topics.in_folder(spark, f"{tmp_path}/job/topics").features
    published = collect_tuples(
        decode_features(topic.read()), *FEATURE_KEY, "feature_value"
    )
    assert published == [
        ("gone", "avg_dwell_time", "5.00"),
        ("gone", "click_rate", "1.00"),
        ("open", "click_rate", "0.50"),
    ]


@pytest.mark.parametrize("kind", [ContentLookup, LatestValues])
def test_quarantine_accumulates_rejected_messages_without_duplicates(
    spark, tmp_path, kind
):
    table = kind(spark, str(tmp_path))
    for message_id in (1, 2, 2, 3):
        table.apply(
            create_df(
                spark,
                inputs.METADATA_MESSAGES.schema,
                [(message_id, parse_utc("11:00:00"), "c", "{")],
            )
        )
    quarantined_rows = collect_tuples(
        table.quarantine.read(), "message_id", "payload", "reason"
    )
    assert quarantined_rows == [
        (message_id, "{", "malformed") for message_id in (1, 2, 3)
    ]


def test_click_rate_report_accounts_for_every_input_row(spark, odd_tables, tmp_path):
    report_df = features.batch_click_rate(spark, odd_tables, str(tmp_path))
    skipped_df = SnapshotTable(spark, f"{tmp_path}/skipped").read()
    assert collect_tuples(skipped_df.select("reason").distinct()) == [
        ("bad_time",),
        ("no_user",),
    ]
    [(reported_count,)] = report_df.agg(F.sum("total_events")).collect()
    assert (
        reported_count + skipped_df.count()
        == inputs.DAILY_DUMP.read(spark, odd_tables).count()
    )


def test_every_message_is_accepted_or_quarantined_unchanged(
    spark, odd_tables, tmp_path
):
    messages_df = inputs.EVENT_MESSAGES.read(spark, odd_tables)
    accepted_df, quarantined_df = write_landing_zone(
        decode_events(messages_df), str(tmp_path)
    )
    assert_same_rows(
        quarantined_df.select(*messages_df.columns),
        messages_df.join(accepted_df, "message_id", "left_anti"),
    )


def test_store_compaction_is_idempotent(spark, odd_tables, tmp_path):
    report_df = store.feature_store_compact(spark, odd_tables, f"{tmp_path}/first")
    [(keyless_count,)] = report_df.agg(F.sum("keyless")).collect()
    assert (
        SnapshotTable(spark, f"{tmp_path}/first/keyless").read().count()
        == keyless_count
        > 0
    )

    compacted_df = SnapshotTable(spark, f"{tmp_path}/first/compacted").read()
    compacted_df.write.parquet(inputs.FEATURE_RECORDS.path(f"{tmp_path}/data"))
    rerun_report_df = store.feature_store_compact(
        spark, f"{tmp_path}/data", f"{tmp_path}/second"
    )
    assert rerun_report_df.filter("records_before != records_after").count() == 0


def test_incremental_upserts_match_single_bulk_upsert(spark, odd_tables, tmp_path):
    table = LatestValues(spark, str(tmp_path))
    table.start_from(inputs.FEATURE_RECORDS.read(spark, odd_tables))
    messages = (
        inputs.FEATURE_MESSAGES.read(spark, odd_tables)
        .orderBy(*inputs.MESSAGE_ARRIVAL_ORDER)
        .toArrow()
    )
    for batch in (messages[:15], messages[15:-15], messages[-15:], messages[-15:]):
        table.apply(spark.createDataFrame(batch))
    commit_types = [
        path.name.split(".")[1] for path in sorted(tmp_path.glob("latest/commit=*"))
    ]
    assert commit_types == ["part", "part", "whole", "part", "part"]
    assert_matches_sql(
        table.read().drop("computed_at"),
        odd_tables,
        REFERENCE_SQL[store.feature_store_upsert],
    )


def test_small_upsert_writes_only_affected_keys(spark, odd_tables, tmp_path):
    lookup = ContentLookup(spark, str(tmp_path))
    lookup.start_from(inputs.CONTENT_METADATA.read(spark, odd_tables))
    item_count = lookup.read().count()
    lookup.apply(
        create_df(
            spark,
            inputs.METADATA_MESSAGES.schema,
            [(1, parse_utc("11:00:00"), "viral", "{}")],
        )
    )
    assert collect_tuples(
        spark.read.parquet(str(max(tmp_path.glob("lookup/commit=*")))), "content_id"
    ) == [("viral",)]
    assert lookup.read().count() == item_count > 1


def test_item_reinserted_after_deletion_is_marked_updated(spark, tmp_path):
    def create_messages_df(*rows):
        return create_df(
            spark,
            inputs.METADATA_MESSAGES.schema,
            [(row_id, parse_utc("11:00:00"), *row) for row_id, *row in rows],
        )

    lookup = ContentLookup(spark, str(tmp_path))
    lookup.start_from(
        create_df(
            spark,
            inputs.CONTENT_METADATA.schema,
            [(1, parse_utc("10:00:00"), "c", "news", "k", None)],
        )
    )
    quarantined_df = lookup.apply(
        create_messages_df((1, "c", None), (2, None, "{}"), (3, "c", "{"))
    )
    assert collect_tuples(quarantined_df, "message_id", "reason") == [
        (2, "no_key"),
        (3, "malformed"),
    ]
    assert lookup.read().count() == 0

    lookup.apply(
        create_messages_df((4, "c", '{"content_id": "other", "category": "comedy"}'))
    )
    assert collect_tuples(lookup.read()) == [
        ("c", "comedy", None, parse_utc("11:00:00"), "updated")
    ]
