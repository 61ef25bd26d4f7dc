"""Tests for the CLI, run in the shared test SparkSession."""

import re

import pytest

from featuretide.cli import main
from featuretide.sources import inputs
from featuretide.sources.topics import Topics
from tests.support import append_parquet_file, parse_utc, collect_tuples


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert (
        "user_features_tumbling          Each user's click rate"
        in capsys.readouterr().out
    )


def test_run_accepts_path_and_window_options(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        inputs.DAILY_DUMP,
        [("u", "click", "2025-03-09T10:45:00Z", parse_utc("00:00:00").date())],
    )
    dir_args = [
        "--data-dir",
        str(tmp_path),
        "--output-dir",
        f"{tmp_path}/job",
        "--result-dir",
        f"{tmp_path}/result",
    ]
    main(["run", "batch_click_rate", *dir_args, "--user-window", "30m"])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_tuples(result_df, "window_label", "click_rate") == [
        ("10:30:00 - 11:00:00", "1.00")
    ]
    assert (tmp_path / "job" / "report").is_dir()


def test_run_rejects_option_unsupported_by_query():
    with pytest.raises(SystemExit, match="metadata_latest takes no config"):
        main(
            [
                "run",
                "metadata_latest",
                "--data-dir",
                "unused",
                "--watermark-delay",
                "1m",
            ]
        )


def test_publish_serve_board_and_search_end_to_end(spark, tmp_path, capsys):
    # Synthetic event payload.
    payload = '{"user_id": "u", "content_id": "c", "event_type": "view"}'
    append_parquet_file(
        tmp_path, inputs.EVENT_MESSAGES, [(1, 0, parse_utc("10:00:00"), payload)]
    )
    append_parquet_file(
        tmp_path,
        inputs.CONTENT_METADATA,
        [(1, parse_utc("10:00:01"), "c", "news", "k", None)],
    )
    topic_args = ["--topic-dir", f"{tmp_path}/topics"]
    job_args = ["--output-dir", f"{tmp_path}/job"]
    board_args = ["--output-dir", f"{tmp_path}/board"]

    main(["board", *topic_args, *board_args, "--once"])
    for source in ("catalogue", "events"):
        main(["publish", source, *topic_args, "--data-dir", str(tmp_path)])
    main(["serve", *topic_args, *job_args, "--replay", "--once", "--shards", "2"])
    published_df = Topics.in_folder(spark, f"{tmp_path}/topics").features.read()
    assert collect_tuples(published_df, "message_key") == [
        ('{"entity_id":"u","feature_name":"affinity_news"}',)
    ]
    main(["search", "u", *job_args])
    assert "|affinity_news|1 " in capsys.readouterr().out

    main(["board", *topic_args, *board_args, "--once"])
    main(["search", "u", *board_args, "--board"])
    assert re.search(
        r"\|freshness_ms\|.*\|affinity_news\|1 ", capsys.readouterr().out, re.DOTALL
    )

    # Expect one event and a null watermark, because the second shard has no events yet.
    main(["progress", *job_args])
    assert re.search(r"\|batch-0\|[^|]+\|1 +\|NULL +\|", capsys.readouterr().out)
