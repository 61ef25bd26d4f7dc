"""Tests for decoding raw messages. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featuretide.functions.strict_json import is_json, parse_objects
from featuretide.operators.decoding import (
    BadTime,
    decode_events,
    decode_features,
    decode_metadata,
    profile_event_payloads,
)
from featuretide.operators.encoding import encode_features
from featuretide.sources.inputs import FEATURE_MESSAGES
from tests.support import parse_utc, create_df, records, collect_tuples

ARRIVAL = parse_utc("12:00:00")


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        FEATURE_MESSAGES.schema,
        [(i, ARRIVAL, payload) for i, payload in enumerate(payloads)],
    )


def decode_column(spark, decoder, payloads, column):
    return [
        value
        for _, value in collect_tuples(
            decoder(create_messages_df(spark, payloads)), "message_id", column
        )
    ]


def event(user='"u"', dwell="1", time='"2025-03-09T10:00:00Z"'):
    required_fields = f'"user_id": {user}, "content_id": "c", "event_type": "view"'
    return f'{{{required_fields}, "dwell_time_ms": {dwell}, "timestamp": {time}}}'


def test_invalid_events_get_first_matching_rejection_reason(spark):
    cases = {
        event(): None,
        f" \n{event()}\t": None,
        '{"user_id": null, "content_id": null, "event_type": null}': None,
        None: "no_payload",
        "": "malformed",
        event()[:-1]: "malformed",
        event().replace('"', "'"): "malformed",
        event() + "x": "malformed",
        event(time='"\\1'): "malformed",
        event() + event(): "malformed",
        event(dwell="NaN"): "malformed",
        event(dwell="01"): "malformed",
        event(user='"raw\ttab"'): "malformed",
        event() + ',{"marker":""}': "malformed",
        f"[{event()}]": "not_object",
        "null": "not_object",
        "12": "not_object",
        '{"User_Id": "u", "nested": {"user_id": "u"}}': "missing_user_id",
        '{"user_id": "u", "event_type": "view"}': "missing_content_id",
        '{"user_id": "u", "content_id": "c"}': "missing_event_type",
    }
    assert (
        dict(zip(cases, decode_column(spark, decode_events, cases, "reason"))) == cases
    )


def test_any_json_value_is_coerced_to_string_id(spark):
    cases = {
        '" u:1 "': " u:1 ",
        '"\\u00e9\\n"': "é\n",
        '""': "",
        "12": "12",
        "1.50": "1.50",
        "1E3": "1E3",
    }
    cases |= {
        "true": "true",
        "null": "null",
        "[1]": "",
        '{"a": 1}': "",
        '"first", "user_id": "last"': "last",
    }
    assert decode_column(
        spark, decode_events, [event(user=user) for user in cases], "user_id"
    ) == list(cases.values())


def test_mistyped_dwell_time_is_coerced_or_defaults_to_zero(spark):
    cases = {
        "1200": 1200,
        "-12.9": -12,
        "1e3": 1000,
        '"34"': 34,
        '"34.9"': 34,
        "true": 1,
    }
    cases |= dict.fromkeys(
        ['"true"', "false", "null", '"soon"', "[5]", "9223372036854775808"], 0
    )
    payloads = [event(dwell=dwell) for dwell in cases]
    assert decode_column(spark, decode_events, payloads, "dwell_time_ms") == list(
        cases.values()
    )


def test_invalid_timestamp_falls_back_to_arrival_or_current_time(spark):
    times = ('"2025-03-09T10:00:00.123999Z"', '"10 o\'clock"', "1741514400")
    raw_df = create_messages_df(spark, [event(time=time) for time in times])
    valid_row = (parse_utc("10:00:00.123"), False)
    assert collect_tuples(decode_events(raw_df), "event_time", "time_fallback") == [
        valid_row,
        (ARRIVAL, True),
        (ARRIVAL, True),
    ]
    started_at = datetime.now(UTC)
    [(parsed_time,), *fallback_rows] = collect_tuples(
        decode_events(raw_df, BadTime.NOW), "event_time"
    )
    assert parsed_time == valid_row[0]
    assert [started_at <= time <= datetime.now(UTC) for (time,) in fallback_rows] == [
        True,
        True,
    ]


def test_reject_policy_rejects_invalid_timestamp(spark):
    raw_df = create_messages_df(
        spark, [event(), event(time='"2025-03-09T10:00:00+02:00"'), "{}"]
    )
    reasons = collect_tuples(
        decode_events(raw_df, BadTime.REJECT), "message_id", "reason"
    )
    assert reasons == [(0, None), (1, "bad_timestamp"), (2, "missing_user_id")]


def test_strict_mode_error_includes_message_id(spark):
    assert (
        decode_events(create_messages_df(spark, [event()]), strict=True).first().reason
        is None
    )
    with pytest.raises(
        PySparkException, match="event message 1 is unusable: not_object"
    ):
        decode_events(create_messages_df(spark, [event(), "[]"]), strict=True).collect()


def test_metadata_keeps_non_string_values_as_compact_json(spark):
    payloads = [
        '{"category": [1.50, "a b", {"k": null}]}',
        '{"category": null}',
        '{"category": 7}',
        "{}",
        None,
    ]
    assert decode_column(spark, decode_metadata, payloads, "category") == [
        '[1.50,"a b",{"k":null}]',
        None,
        "7",
        None,
        None,
    ]
    assert decode_column(spark, decode_metadata, payloads, "deleted") == [
        False,
        False,
        False,
        False,
        True,
    ]


def test_feature_records_encode_decode_round_trip(spark):
    schema = "entity_id string, feature_name string, feature_value string, computed_at timestamp"
    rows = [
        ("u", "click_rate", "0.50", parse_utc("10:00:00")),
        ('"\\/\x01\x1f\n', None, "\U0001f600é", parse_utc("10:00:00.000001")),
    ]
    encoded_df = encode_features(create_df(spark, schema, rows)).select(
        "message_key", "payload"
    )
    assert collect_tuples(
        decode_features(encoded_df),
        "entity_id",
        "feature_name",
        "feature_value",
        "computed_at",
    ) == sorted(rows)
    assert collect_tuples(encoded_df, "message_key") == [
        ('{"entity_id":"\\"\\\\/\\u0001\\u001F\\n","feature_name":null}',),
        ('{"entity_id":"u","feature_name":"click_rate"}',),
    ]


def test_profile_counts_duplicate_key_once_using_last_value(spark):
    profile_df = profile_event_payloads(
        create_messages_df(spark, ['{"user_id": 1, "x": [], "user_id": "u"}', "[]"])
    )
    present_fields = collect_tuples(
        profile_df.filter("json_type != 'missing'"),
        "field_name",
        "json_type",
        "messages",
    )
    assert present_fields == [("user_id", "string", 1), ("x", "array", 1)]
    assert profile_df.filter("json_type = 'missing'").count() == 4


def parse_strict_json(payload):
    """Parse JSON in Python, with each number as a 1-tuple of its raw text. Raise `ValueError` if not strict JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        payload,
        parse_int=lambda text: (text,),
        parse_float=lambda text: (text,),
        parse_constant=reject_constant,
    )


def scalar_text(value):
    if isinstance(value, (list, dict)):
        return ""
    return (
        value
        if isinstance(value, str)
        else value[0] if isinstance(value, tuple) else json.dumps(value)
    )


def test_parser_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    valid_payloads = [
        '{"a": "x", "b": 12}',
        '{"a":-0,"b":""}',
        '{"b": [1, {"a": true}], "a": "q\\"\\\\", "a": 1.0e2}',
        "[null]",
    ]
    fragments = [
        *"{}[]:,\"\\ \n\t-+.e01/'$é",
        "true",
        "null",
        "NaN",
        '"a"',
        "\\u0041",
        "",
    ]
    payloads = list(valid_payloads)
    for _ in range(6000):
        text = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randint(0, 2) :]
            )
        payloads.append(text)

    parsed_df, document = parse_objects(
        create_messages_df(spark, payloads), F.col("payload"), ["a", "b"]
    )
    columns = {"json": is_json(F.col("payload")), "object": document.is_valid}
    columns |= {key: document[key].scalar_text for key in "ab"}
    for row in records(parsed_df.withColumns(columns).select("payload", *columns)):
        try:
            value, is_valid = parse_strict_json(row["payload"]), True
        except ValueError:
            value, is_valid = None, False
        members = value if isinstance(value, dict) else {}
        expected = {
            key: scalar_text(members[key]) if key in members else None for key in "ab"
        }
        assert row == {
            "payload": row["payload"],
            "json": is_valid,
            "object": isinstance(value, dict),
            **expected,
        }
