"""The command line: list and run the queries, run the services between topics, and look at what they hold."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig, Windows
from featuretide.jobs.catalogue import publish_catalogue
from featuretide.operators.decoding import BadTime, decode_events
from featuretide.plans import (
    affinity,
    catalogue,
    engagement,
    features,
    ingest,
    lateness,
    models,
    store,
    streams,
)
from featuretide.session import build_session
from featuretide.sources.inputs import CONTENT_METADATA, EVENT_MESSAGES
from featuretide.sources.topics import TOPIC_NAMES, Topics
from featuretide.streaming.board import FeatureBoardJob
from featuretide.streaming.feature_job import FeatureJob
from featuretide.streaming.feature_store import search_table
from featuretide.streaming.stall_monitor import StallMonitorJob
from featuretide.workspace import new_scratch_path

QUERY_MODULES = (
    streams,
    features,
    ingest,
    catalogue,
    affinity,
    lateness,
    store,
    engagement,
    models,
)

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as '30s', '5m' or '1h'."""
    parts = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if parts is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a number followed by one of {', '.join(_DURATION_UNITS)}"
        )
    return timedelta(**{_DURATION_UNITS[parts[2]]: int(parts[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a 'name=value' pair."""
    name, value = text.split("=", 1)
    return name, value


def _list_queries(_arguments: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = available_queries()[arguments.query]
    config = _config(arguments)
    options = {
        "output_dir": arguments.output_dir,
        "config": config if config != DEFAULTS else None,
        "cutoff": arguments.cutoff,
        "strict": arguments.strict,
        "bad_time": arguments.bad_time,
    }
    query_kwargs = {name: value for name, value in options.items() if value}
    unsupported = query_kwargs.keys() - inspect.signature(query).parameters.keys()
    if unsupported:
        raise SystemExit(
            f"{arguments.query} takes no {' and no '.join(sorted(unsupported))}"
        )

    result = query(build_session(arguments.master), arguments.data_dir, **query_kwargs)
    if arguments.result_dir:
        result.write.parquet(arguments.result_dir)
    else:
        result.show(truncate=False)


def _publish(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    topics = _create_topics(spark, arguments)
    if arguments.log == "catalogue":
        output_dir = arguments.output_dir or new_scratch_path(spark, "catalogue")
        publish_catalogue(
            CONTENT_METADATA.read(spark, arguments.data_dir),
            topics.metadata,
            output_dir,
        )
    else:
        topics.events.publish(EVENT_MESSAGES.read(spark, arguments.data_dir))


def _serve(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    topics = _create_topics(spark, arguments)
    job = FeatureJob(
        spark,
        arguments.output_dir,
        _config(arguments),
        interval=None if arguments.once else arguments.interval,
        sink=topics.features,
        bad_time=arguments.bad_time
        or (BadTime.ARRIVAL if arguments.replay else BadTime.NOW),
        strict=arguments.strict,
        shards=(
            None
            if arguments.shared_watermark
            else spark.range(arguments.shards).toDF("shard_no")
        ),
    )
    if arguments.rebuild:
        job.rebuild(topics.events.read(), topics.metadata.read())
    if arguments.replay:
        query = job.start(
            topics.events.stream_from_earliest(), topics.metadata.stream_from_earliest()
        )
    else:
        query = job.subscribe(topics.events, topics.metadata)
    query.awaitTermination()


def _board(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    topic = _create_topics(spark, arguments).features
    interval = None if arguments.once else arguments.interval
    job = FeatureBoardJob(
        spark, arguments.output_dir, interval, real_clock=not arguments.replay
    )
    messages = (
        topic.stream_from_earliest()
        if arguments.replay
        else topic.stream_from_latest("feature-board")
    )
    job.start(messages).awaitTermination()


def _monitor(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    topic = _create_topics(spark, arguments).events
    interval = None if arguments.once else arguments.interval
    job = StallMonitorJob(
        spark, arguments.output_dir, interval=interval, real_clock=not arguments.replay
    )
    messages = (
        topic.stream_from_earliest()
        if arguments.replay
        else topic.stream_from_latest("stall-monitor")
    )
    events = decode_events(messages).withColumn(
        "event_time", F.when(~F.col("time_fallback"), F.col("event_time"))
    )
    job.start(events, topic.read() if arguments.replay else None).awaitTermination()


def _search(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    job_dir = arguments.output_dir
    table = (
        FeatureBoardJob(spark, job_dir).board
        if arguments.board
        else FeatureJob(spark, job_dir).store.latest
    )
    search_table(table, arguments.entity).show(arguments.rows, truncate=False)


def _progress(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    job_dir = arguments.output_dir
    if arguments.monitor:
        progress = (
            StallMonitorJob(spark, job_dir).metrics.read().orderBy(F.desc("polled_at"))
        )
    else:
        windows = FeatureJob(spark, job_dir).windows
        windows.lag_now().show(truncate=False)
        progress = windows.progress.read().orderBy(F.desc("recorded_at"))
    progress.show(arguments.rows, truncate=False)


def _create_topics(spark: SparkSession, arguments: argparse.Namespace) -> Topics:
    if arguments.brokers:
        return Topics.on_kafka(
            spark, arguments.brokers, arguments.topics, dict(arguments.kafka_option)
        )
    return Topics.in_folder(spark, arguments.topic_dir, arguments.topics)


def _config(arguments: argparse.Namespace) -> FeatureConfig:
    return FeatureConfig(
        Windows.tumbling(arguments.user_window),
        Windows(arguments.content_window, arguments.content_slide),
        arguments.watermark_delay,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featuretide", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name the queries").set_defaults(
        command=_list_queries
    )

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--master", help="such as 'local[8]'; leave it out under spark-submit"
        )
        return subparser

    run = add_command("run", _run_query, "run one query over a data folder")
    run.add_argument("query", choices=available_queries(), metavar="QUERY")
    run.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    run.add_argument(
        "--output-dir",
        help="where a job keeps its tables and checkpoint; give it again to resume",
    )
    run.add_argument(
        "--result-dir",
        help="a new folder for the returned rows; without it a few are printed",
    )
    run.add_argument(
        "--cutoff", type=instant, help="models learn from the events before this time"
    )
    _add_feature_options(run)

    publish = add_command(
        "publish",
        _publish,
        "send the catalogue or archived event messages to their topic",
    )
    publish.add_argument("log", choices=("catalogue", "events"))
    publish.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    publish.add_argument(
        "--output-dir", help="where catalogue rows without a content id are set aside"
    )
    _add_topic_options(publish)

    serve = add_command("serve", _serve, "run the feature job between topics")
    serve.add_argument(
        "--shards",
        type=int,
        default=0,
        help="wait for this many shards even before their first event",
    )
    serve.add_argument(
        "--shared-watermark",
        action="store_true",
        help="do not wait for the slowest shard",
    )
    serve.add_argument(
        "--rebuild",
        action="store_true",
        help="first recover, in a new folder, from the topics so far",
    )
    _add_service_options(serve)
    _add_feature_options(serve)

    _add_service_options(
        add_command(
            "board",
            _board,
            "keep a dashboard's table of the feature topic's latest values",
        )
    )
    monitor = add_command(
        "monitor",
        _monitor,
        "record the event topic's lag every two seconds, even in silence",
    )
    _add_service_options(monitor)
    monitor.set_defaults(interval=timedelta(seconds=2))

    search = add_command("search", _search, "show the latest values")
    search.add_argument(
        "entity", nargs="?", help="a user or content id; without it, any"
    )
    search.add_argument(
        "--board",
        action="store_true",
        help="the folder is the board's, not the feature job's",
    )
    progress = add_command(
        "progress", _progress, "show the feature job's watermark, lag and late drops"
    )
    progress.add_argument(
        "--monitor",
        action="store_true",
        help="the folder is the monitor's, not the feature job's",
    )
    for view_parser in (search, progress):
        view_parser.add_argument("--output-dir", required=True, help="the job's folder")
        view_parser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
    return parser


def _add_feature_options(parser: argparse.ArgumentParser) -> None:
    for option, default in (
        ("--user-window", DEFAULTS.user_windows.size),
        ("--content-window", DEFAULTS.content_windows.size),
        ("--content-slide", DEFAULTS.content_windows.slide),
        ("--watermark-delay", DEFAULTS.watermark_delay),
    ):
        parser.add_argument(
            option,
            type=duration,
            default=default,
            help="such as 30s or 1h (default %(default)s)",
        )
    parser.add_argument(
        "--bad-time",
        type=BadTime,
        choices=list(BadTime),
        help="for events with no readable time",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unusable event message"
    )


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument("--brokers", help="Kafka bootstrap servers")
    transport.add_argument(
        "--topic-dir", help="a folder that holds the topics as Parquet files"
    )
    parser.add_argument(
        "--topics",
        nargs=3,
        default=TOPIC_NAMES,
        metavar=("EVENTS", "METADATA", "FEATURES"),
    )
    parser.add_argument(
        "--kafka-option",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark's Kafka connector, such as maxOffsetsPerTrigger=1000000; may be repeated",
    )


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    _add_topic_options(parser)
    parser.add_argument(
        "--output-dir", required=True, help="the job's tables, state and checkpoint"
    )
    parser.add_argument(
        "--interval",
        type=duration,
        default=timedelta(seconds=30),
        help="time between micro-batches",
    )
    parser.add_argument(
        "--once", action="store_true", help="read what has arrived and end"
    )
    parser.add_argument(
        "--replay",
        action="store_true",
        help="start at the earliest message; arrivals are the clock",
    )
