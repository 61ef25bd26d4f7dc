"""Tests for folder-backed topics and Kafka topics, with Spark's Kafka connector mocked."""

from pyspark.sql import functions as F

from featuretide.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    Topics,
    from_kafka_records,
)
from tests.support import parse_utc, create_df, collect_tuples


def test_stream_from_latest_reads_all_messages_published_after_first_start(
    spark, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")

    def send(message_id, arrived_at="10:00:00"):
        topic.publish(
            create_df(
                spark,
                MESSAGE_SCHEMA,
                [(message_id, 0, parse_utc(arrived_at), None, "text")],
            )
        )

    def consume():
        writer = topic.stream_from_latest("reader").writeStream.option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        )
        writer.trigger(availableNow=True).start(
            f"{tmp_path}/seen", format="parquet"
        ).awaitTermination()

    send(1)
    consume()
    send(2)
    send(3, arrived_at="09:00:00")
    consume()
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/seen"), "message_id") == [
        (2,),
        (3,),
    ]


def test_kafka_message_ids_are_unique_and_increasing_within_shard(spark):
    schema = (
        "key string, value string, partition int, offset bigint, timestamp timestamp"
    )
    records = create_df(
        spark,
        schema,
        [
            ("k", "é", 0, 1, parse_utc("10:00:00")),
            (None, None, 1, 0, parse_utc("10:00:00")),
        ],
    )
    binary_records = records.withColumns(
        {name: F.col(name).cast("binary") for name in ("key", "value")}
    )
    assert collect_tuples(from_kafka_records(binary_records)) == [
        (1, 1, parse_utc("10:00:00"), None, None),
        (65536, 0, parse_utc("10:00:00"), "k", "é"),
    ]


def test_kafka_streams_set_starting_offsets_and_forward_extra_options(
    spark, monkeypatch
):
    load_calls = []

    def fake_load(_reader, **options):
        load_calls.append(options)
        return create_df(
            spark,
            "key string, value string, partition int, offset bigint, timestamp timestamp",
            [],
        )

    monkeypatch.setattr(type(spark.readStream), "load", fake_load)
    topics = Topics.on_kafka(
        spark, "broker.invalid:9092", options={"minPartitions": "64"}
    )
    assert (
        topics.events.stream_from_latest("reader").dtypes
        == create_df(spark, MESSAGE_SCHEMA, []).dtypes
    )
    topics.metadata.stream_from_earliest()

    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "minPartitions": "64",
    }
    common_options["maxOffsetsPerTrigger"] = "100000000"
    assert load_calls == [
        {
            **common_options,
            "subscribe": "user-events",
            "startingOffsets": "latest",
            "groupIdPrefix": "reader",
        },
        {
            **common_options,
            "subscribe": "content-metadata",
            "startingOffsets": "earliest",
        },
    ]


def test_kafka_publish_preserves_arrival_order_per_key(spark, monkeypatch, tmp_path):
    def fake_save(writer, topic, **_options):
        writer.parquet(f"{tmp_path}/{topic}")

    rows = [
        (1, 0, parse_utc("10:00:01"), "k", "third"),
        (3, 0, parse_utc("10:00:00"), "k", None),
        (2, 0, parse_utc("10:00:00"), "k", ""),
    ]
    messages = create_df(spark, MESSAGE_SCHEMA, rows).repartition(3)
    monkeypatch.setattr(type(messages.write), "save", fake_save)
    Topics.on_kafka(spark, "broker.invalid:9092").features.publish(messages)
    published_rows = spark.read.parquet(f"{tmp_path}/feature-store").collect()
    assert [(row.key, row.value) for row in published_rows] == [
        ("k", ""),
        ("k", None),
        ("k", "third"),
    ]
