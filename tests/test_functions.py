"""Tests that compare column expressions with plain Python results."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from featuretide.functions import instants
from featuretide.functions.decimals import plain_decimal, format_ratio, whole_part
from featuretide.functions.text import trim_white_space
from tests.support import parse_utc, evaluate_expression


def evaluate_text_cases(spark, function, cases):
    """Apply `function` to each key of `cases` and return a dict of results to compare with `cases`."""
    return dict(
        zip(
            cases,
            evaluate_expression(
                spark,
                "text string",
                [(text,) for text in cases],
                function(F.col("text")),
            ),
        )
    )


def exact_ratio(numerator, denominator):
    if denominator == 0:
        return "0.00"
    with localcontext(prec=60):
        return str(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            + 0
        )


def test_format_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-41, 42)
        for denominator in (0, 1, 3, 8, 40, 200, 201, 1000)
    ]
    pairs += [
        (2**63 - 1, 2),
        (-(2**63), 3),
        (10**15 // 200 - 1, 10**15),
        (199, 200),
        (-199, 200),
    ]
    actual = evaluate_expression(
        spark,
        "top bigint, bottom bigint",
        pairs,
        format_ratio(F.col("top"), F.col("bottom")),
    )
    assert actual == [exact_ratio(*pair) for pair in pairs]


def test_plain_decimal_returns_null_for_other_formats(spark):
    cases = {"0.50": 0.5, "-12": -12.0, "007": 7.0}
    cases |= dict.fromkeys(
        ["NaN", "0,50", "1e3", "+1", ".5", "5.", " 1", "1\n", "١", "", None]
    )
    assert evaluate_text_cases(spark, plain_decimal, cases) == cases


def test_whole_part_truncates_toward_zero_without_precision_loss(spark):
    cases = {
        "12.7": 12,
        "-12.7": -12,
        "-0.9": 0,
        "1.5e3": 1500,
        "15E-1": 1,
        "0e999": 0,
        "0.99999999999999999999": 0,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    cases |= dict.fromkeys(
        ["9223372036854775808", "1e19", "1e999", "NaN", "0x10", "12ms", "-", "", None]
    )
    assert evaluate_text_cases(spark, whole_part, cases) == cases


def test_parse_strict_utc_requires_valid_date_and_z_suffix(spark):
    cases = {
        "2025-03-09T02:30:00Z": parse_utc("02:30:00"),
        "2024-02-29T23:59:59.123456789Z": parse_utc("2024-02-29 23:59:59.123456"),
    }
    cases |= dict.fromkeys(
        [
            "2025-03-09T02:30:00",
            "2025-03-09 02:30:00Z",
            "2025-03-09T02:30:00+00:00",
            "2025-02-29T00:00:00Z",
            "2025-03-09T24:00:00Z",
            "2025-03-09T23:59:60Z",
            "2025-03-09T02:30:00.1234567890Z",
            "2025-03-09T02:30:00Z\n",
        ]
    )
    assert evaluate_text_cases(spark, instants.parse_strict_utc, cases) == cases


def test_parse_any_zone_defaults_to_utc_without_offset(spark):
    cases = {
        "2025-03-09 02:30:00.250": parse_utc("02:30:00.250"),
        "2025-03-09T02:30:00Z": parse_utc("02:30:00"),
        "2025-03-09T02:30:00+05:30": parse_utc("2025-03-08 21:00:00"),
        "2025-03-09T02:30:00.9999999999-00:15": parse_utc("02:45:00.999999"),
    }
    cases |= dict.fromkeys(
        [
            "2025-03-09",
            "2025-03-09T02:30",
            "2025-03-09T02:30:00+0530",
            "2025-13-01 00:00:00",
            None,
        ]
    )
    assert evaluate_text_cases(spark, instants.parse_any_zone, cases) == cases


def test_timestamps_are_formatted_and_floored_in_utc_including_pre_epoch(spark):
    times = [
        (datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),),
        (parse_utc("05:31:00"),),
        (None,),
    ]
    expression = F.struct(
        instants.format_iso("time").alias("padded"),
        instants.format_iso("time", pad_whole_seconds=False).alias("short"),
        instants.floor_timestamp("time", instants.HOUR).alias("hour"),
        instants.utc_date("time").alias("day"),
    )
    assert [
        tuple(row.values())
        for row in evaluate_expression(spark, "time timestamp", times, expression)
    ] == [
        (
            "1969-12-31T23:59:59.500000Z",
            "1969-12-31T23:59:59.500000Z",
            parse_utc("1969-12-31 23:00:00"),
            date(1969, 12, 31),
        ),
        (
            "2025-03-09T05:31:00.000000Z",
            "2025-03-09T05:31:00Z",
            parse_utc("05:00:00"),
            date(2025, 3, 9),
        ),
        (None, None, None, None),
    ]


def test_lag_is_clamped_at_zero_but_freshness_can_be_negative(spark):
    pairs = [
        (parse_utc("10:00:00"), parse_utc("10:00:01.000995")),
        (parse_utc("10:00:00.000005"), parse_utc("10:00:00")),
        (None, parse_utc("10:00:00")),
    ]
    schema = "then timestamp, now timestamp"
    assert evaluate_expression(
        spark, schema, pairs, instants.lag_millis("then", "now")
    ) == [1000, 0, 0]
    freshness = evaluate_expression(
        spark, schema, pairs, instants.freshness_millis("then", "now")
    )
    assert freshness == [Decimal("1001.00"), Decimal("-0.01"), None]


def test_trim_strips_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\t a b \n": "a b", "　 ": "", "​a": "​a", None: None}
    assert evaluate_text_cases(spark, trim_white_space, cases) == cases
