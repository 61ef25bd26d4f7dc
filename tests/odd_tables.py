"""Small synthetic input tables with nulls, ties, duplicates, hot keys and malformed text."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from featuretide.sources import inputs
from tests.support import append_parquet_file, parse_utc

START = parse_utc("2025-03-09 22:00:00")
SECONDS = 4 * 3600

# The first value in each list is the hot key. Some IDs differ only in case or whitespace, or sort differently in UTF-16.
USERS = [
    "hot",
    "ann",
    "Ann",
    " ann",
    "",
    "a_b",
    "a",
    "zoë",
    "\U0001f600",
    "￮",
    "same",
    None,
]
ITEMS = [
    "viral",
    "c1",
    "C1",
    "c2",
    "c3",
    "c4",
    "c5",
    "c6",
    "",
    "\U0001f600",
    "￮",
    "same",
    None,
]
CATEGORIES = [
    "news",
    "News",
    "news ",
    "",
    "café",
    "café",
    'say "hi"\\',
    "\U0001f600",
    "￮",
    None,
]
EVENT_TYPES = [
    "view",
    "view",
    "click",
    "click",
    "like",
    "share",
    "Click",
    "scroll",
    None,
]
DWELL_TIMES = [1, 5, 1_000, 119_999, 0, -7, 2**31 + 1, -(2**40) - 1, None]
LATENESS_SECONDS = [0, 0, 0, 0, 1, -20, 30, 31, 90, 330, 630, 930, 3630, 90_000]
FEATURE_NAMES = [
    "click_rate",
    "avg_dwell_time",
    "engagement_rate",
    "affinity_news",
    "affinity_",
    "b_c",
    "c",
    None,
]
FEATURE_VALUES = [
    "0.50",
    "0.50",
    "0.5",
    "12",
    "-3.25",
    "NaN",
    "0,50",
    "1e3",
    "",
    "line\nbreak",
    None,
]
INVALID_TIMESTAMPS = [
    "",
    "yesterday",
    "2025-02-30T10:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[1]",
    "null",
    '"text"',
    "{}",
    "{'user_id': 'x'}",
    '{"user_id": "x"',
    '{"a": 1} x',
]


def write_edge_case_tables(data_dir: Path, rows: int = 600, seed: int = 7) -> str:
    """Write each input table as two Parquet files, out of arrival order, and return the data directory."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = {
        inputs.USER_EVENTS: generator.log(rows, generator.event),
        inputs.EVENT_MESSAGES: generator.log(rows, generator.event_message),
        inputs.CONTENT_METADATA: generator.log(rows // 3, generator.version),
        inputs.METADATA_MESSAGES: generator.log(rows // 6, generator.metadata_message),
        inputs.FEATURE_RECORDS: generator.log(rows, generator.record),
        inputs.FEATURE_MESSAGES: generator.log(rows // 2, generator.feature_message),
        inputs.DAILY_DUMP: [generator.dump_row() for _ in range(rows)],
        inputs.LOOKUP_REQUESTS: generator.requests(rows // 3),
    }
    for table, table_rows in tables.items():
        append_parquet_file(data_dir, table, table_rows[::2])
        append_parquet_file(data_dir, table, table_rows[1::2])
    return str(data_dir)


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng

    def log(
        self, count: int, row_factory: Callable[[int, datetime], tuple]
    ) -> list[tuple]:
        """Generate rows with IDs unrelated to time; every tenth row duplicates the previous one under a new ID."""
        ids = self.chance.sample(range(-count, 10 * count), count)
        rows = []
        for index, row_id in enumerate(ids):
            rows.append(
                (row_id, *rows[-1][1:])
                if index % 10 == 9
                else row_factory(row_id, self.arrival())
            )
        return rows

    def arrival(self) -> datetime:
        """Generate an arrival time on a coarse grid to produce ties and hit window boundaries.

        About a third of arrivals share the same timestamp.
        """
        if self.chance.random() < 1 / 3:
            return START + timedelta(hours=1, seconds=30)
        return START + timedelta(
            seconds=self.chance.randrange(0, SECONDS, 30),
            microseconds=self.pick([0, 0, 1, 999]),
        )

    def pick(self, choices: Sequence):
        return self.chance.choice(choices)

    def skewed(self, choices: Sequence):
        return choices[0] if self.chance.random() < 1 / 3 else self.pick(choices)

    def earlier(self, arrival: datetime) -> datetime | None:
        return (
            None
            if self.chance.random() < 0.05
            else arrival - timedelta(seconds=self.pick(LATENESS_SECONDS))
        )

    def time_text(self, arrival: datetime) -> str | None:
        event_time = self.earlier(arrival)
        if event_time is None:
            return self.pick(INVALID_TIMESTAMPS)
        naive_iso = event_time.replace(tzinfo=None).isoformat()
        return self.pick(
            [f"{naive_iso}Z"] * 5
            + [
                naive_iso,
                naive_iso.replace("T", " "),
                f"{naive_iso}+05:30",
                f"{naive_iso}-01:00",
            ]
        )

    def payload(self, fields: dict) -> str | None:
        """Serialize `fields` as JSON, sometimes with reordered, missing, mistyped or extra fields.

        Occasionally returns a malformed payload instead.
        """
        key = self.pick(list(fields))
        variants = [
            dict(reversed(fields.items())),
            {name: value for name, value in fields.items() if name != key},
            {**fields, key: self.pick([12, 1.5, True, None, [1, "a"], {"x": 1}])},
            {**fields, "extra": {key: "nested"}},
        ]
        if self.chance.random() < 0.1:
            return self.pick(MALFORMED_PAYLOADS)
        return json.dumps(
            self.pick([fields] * 6 + variants), ensure_ascii=self.pick([True, False])
        )

    def event(self, event_id: int, arrival: datetime) -> tuple:
        interaction = (
            self.skewed(USERS),
            self.skewed(ITEMS),
            self.pick(EVENT_TYPES),
            self.pick(DWELL_TIMES),
        )
        return (
            event_id,
            self.pick([0, 0, 1, 2]),
            arrival,
            *interaction,
            self.earlier(arrival),
        )

    def event_message(self, message_id: int, arrival: datetime) -> tuple:
        _, shard_no, _, *interaction, _ = self.event(message_id, arrival)
        keys = ("user_id", "content_id", "event_type", "dwell_time_ms", "timestamp")
        return (
            message_id,
            shard_no,
            arrival,
            self.payload(dict(zip(keys, [*interaction, self.time_text(arrival)]))),
        )

    def version(self, version_id: int, arrival: datetime) -> tuple:
        """Generate a content metadata version. Item 'c6' has no versions, and 'unseen' items have no events."""
        content_id = self.skewed(
            [item for item in ITEMS if item != "c6"] + [f"unseen{n}" for n in range(30)]
        )
        return (
            version_id,
            arrival,
            content_id,
            self.skewed(CATEGORIES),
            self.pick(["k1", "k2", None]),
            self.earlier(arrival),
        )

    def metadata_message(self, message_id: int, arrival: datetime) -> tuple:
        _, _, content_id, category, creator_id, _ = self.version(message_id, arrival)
        fields = {
            "content_id": content_id,
            "category": category,
            "creator_id": creator_id,
        }
        payload = self.payload({**fields, "publish_timestamp": self.time_text(arrival)})
        return (
            message_id,
            arrival,
            self.pick([content_id] * 8 + ["other", None]),
            self.pick([payload] * 6 + [None]),
        )

    def record(self, record_id: int, arrival: datetime) -> tuple:
        is_hot_key = self.chance.random() < 1 / 3
        key = (
            (USERS[0], FEATURE_NAMES[0])
            if is_hot_key
            else (self.pick(USERS), self.pick(FEATURE_NAMES))
        )
        return (
            record_id,
            arrival,
            *key,
            self.pick(FEATURE_VALUES),
            self.time_text(arrival),
        )

    def feature_message(self, message_id: int, arrival: datetime) -> tuple:
        keys = ("entity_id", "feature_name", "feature_value", "computed_at")
        return (
            message_id,
            arrival,
            self.payload(dict(zip(keys, self.record(message_id, arrival)[2:]))),
        )

    def dump_row(self) -> tuple:
        arrival = self.arrival()
        dump_date = arrival.date() + timedelta(days=self.pick([0, 0, 0, 1]))
        return (
            self.skewed(USERS),
            self.pick(EVENT_TYPES),
            self.time_text(arrival),
            dump_date,
        )

    def requests(self, count: int) -> list[tuple]:
        search_terms = [*USERS, " hot\t", "ho", "HOT", " \n"]
        requests = [
            (request_id, self.arrival(), self.skewed(search_terms))
            for request_id in range(count)
        ]
        return requests + requests[:10]
