"""Strict JSON parsing with built-in expressions, preserving each value's type and original representation.

`from_json` alone accepts text after the closing brace, cannot distinguish a missing key from a null or 12 from
"12", and reformats numbers. To avoid this, a regex first converts every token to a tagged string,

    "abc"  ->  ":abc"          1.50  ->  "1.50:"          null  ->  "null:"

and the payload is parsed as the first element of an array that ends in an untagged marker. A payload
cannot forge the marker, so finding it as the second element proves that the payload is exactly one value.

Most payloads contain only the expected keys, in order, with plain values. A single-regex fast path validates
and splits those at about a third of the cost.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
# Tagging must never make a malformed payload valid. A scalar before a colon therefore stays unquoted, and an
# unterminated string is left unchanged after an empty token, where it causes a syntax error.
_TOKEN = rf'(?s)"({_STRING_BODY})"|({_SCALAR})(?!\s*+:)|(".*)'
_TAGGED_TOKEN = rf'(?s)("):({_STRING_BODY}")|"([^":]++):"'
# An integer or a string without escapes, using the same two capture groups as a token.
_PLAIN_VALUE = r'(?:"([^"\\\x00-\x1f]*)"|(-?(?:0|[1-9]\d*)))'
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


@dataclass(frozen=True)
class JsonValue:
    """The value of one JSON key. If the key is missing, every accessor except `is_missing` returns null."""

    tagged: Column

    @property
    def is_missing(self) -> Column:
        return self.tagged.isNull()

    @property
    def is_true(self) -> Column:
        return self.tagged == "true:"

    @property
    def json_type(self) -> Column:
        """The JSON type: 'string', 'array', 'object', 'null', 'boolean' or 'number'."""
        first_char = F.left(self.tagged, F.lit(1))
        return (
            F.when(first_char == ":", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char == "n", "null")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char.isNotNull(), "number")
        )

    @property
    def string(self) -> Column:
        """The string value, or null for any other type."""
        return F.when(self.tagged.startswith(":"), F.substr(self.tagged, F.lit(2)))

    @property
    def scalar_text(self) -> Column:
        """The string value, the raw text of any other scalar (including 'null'), or '' for an array or object."""
        return F.coalesce(
            self.string, self._literal, F.when(self.tagged.isNotNull(), "")
        )

    @property
    def compact_text(self) -> Column:
        """The string value, null for JSON null, or minified JSON for any other type."""
        container = F.regexp_replace(self.tagged, _TAGGED_TOKEN, "$1$2$3")
        return F.when(
            self.tagged != "null:", F.coalesce(self.string, self._literal, container)
        )

    @property
    def _literal(self) -> Column:
        return F.when(self.tagged.endswith(":"), F.rtrim(self.tagged, F.lit(":")))


@dataclass(frozen=True)
class JsonObject:
    """Selected top-level fields of a payload, accessed as `document["user_id"]`."""

    members: Column

    @property
    def is_valid(self) -> Column:
        """Whether the payload is a strict JSON object."""
        return self.members.isNotNull()

    def __getitem__(self, key: str) -> JsonValue:
        return JsonValue(self.members[f":{key}"])


def parse_objects(
    df: DataFrame, payload: Column, keys: Sequence[str]
) -> tuple[DataFrame, JsonObject]:
    """Parse each payload once. Keys are case-sensitive, and duplicate keys resolve to the last value."""
    plain = F.col("_plain")
    is_plain = F.get(plain, 0) == "{"
    plain_members = F.struct(
        *(
            F.get(plain, index).alias(f":{key}")
            for index, key in enumerate(keys, start=1)
        )
    )

    fields_ddl = ", ".join(f"`:{key}` string" for key in keys)
    parsed = _with_parsed_document(
        df.withColumn("_plain", _split_plain_object(payload, keys)),
        F.when(~is_plain, payload),
        f"struct<{fields_ddl}, marker string>",
    )
    document = F.when(is_plain, plain_members).otherwise(
        F.col("_document").dropFields("marker")
    )
    return _with_pushdown_barrier(parsed, "_members", document), JsonObject(
        F.col("_members")
    )


def explode_members(
    df: DataFrame, payload: Column, expected: Sequence[str]
) -> tuple[DataFrame, Column, JsonValue]:
    """Explode each JSON object to one row per present or `expected` key. Return the rows, key and its last value."""
    present_keys = F.map_keys("_document")
    missing_keys = F.array_except(F.lit([f":{key}" for key in expected]), present_keys)
    members = (
        _with_parsed_document(df, payload, "map<string, string>")
        .withColumns(
            {
                "_key": F.concat(present_keys, missing_keys),
                "_value": F.map_values("_document"),
            }
        )
        .withColumn(
            "_reversed",
            F.when(
                F.size(F.array_distinct("_key")) < F.size("_key"), F.reverse("_key")
            ),
        )
        .select(
            *df.columns,
            "_reversed",
            F.posexplode(F.arrays_zip("_key", "_value")).alias("_place", "_member"),
        )
    )
    key = F.col("_member._key")
    last_index = F.size("_reversed") - F.array_position("_reversed", key)
    deduplicated = members.filter(
        F.col("_reversed").isNull() | (F.col("_place") == last_index)
    )
    return deduplicated, JsonValue(key).string, JsonValue(F.col("_member._value"))


def is_json(payload: Column) -> Column:
    """Check whether the payload is exactly one strict JSON value of any type."""
    parsed = _parse_with_marker(payload, "string")
    return F.coalesce(
        _is_pair(parsed) & (F.get(parsed["pair"], 1) == '{"marker":""}'), F.lit(False)
    )


def write_object(**members: Column) -> Column:
    """Serialize `members` as a compact JSON object, preserving their order and including nulls."""
    fields = (value.alias(key) for key, value in members.items())
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _split_plain_object(payload: Column, keys: Sequence[str]) -> Column:
    """Return '{' and the tagged values if the payload is `keys` with plain values; otherwise the first item is ''."""
    members_pattern = ", ?".join(f'"{re.escape(key)}": ?{_PLAIN_VALUE}' for key in keys)
    tagged_values = (f"${2 * index + 3}:${2 * index + 2}" for index in range(len(keys)))
    lines = F.regexp_replace(
        payload,
        rf"(?s)\A(?:(\{{){members_pattern}\}}|.*)\z",
        "\n".join(["$1", *tagged_values]),
    )
    return F.split(lines, "\n")


def _with_parsed_document(
    df: DataFrame, payload: Column, element_type: str
) -> DataFrame:
    parsed = _with_pushdown_barrier(
        df, "_parsed", _parse_with_marker(payload, element_type)
    )
    pair = F.col("_parsed.pair")
    is_object = _is_pair(F.col("_parsed")) & F.get(pair, 1)["marker"].isNotNull()
    return parsed.withColumn("_document", F.when(is_object, F.get(pair, 0)))


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator to block predicate pushdown, so filters do not each re-evaluate `value`."""
    return df.withColumn(name, F.explode(F.array(value)))


def _parse_with_marker(payload: Column, element_type: str) -> Column:
    tagged = F.regexp_replace(payload, _TOKEN, '"$2:$1"$3')
    wrapped = F.concat(F.lit('{"pair":['), tagged, F.lit(',{"marker":""}]}'))
    return F.from_json(
        wrapped, f"pair array<{element_type}>, corrupt string", _PARSER_OPTIONS
    )


def _is_pair(parsed: Column) -> Column:
    return parsed["corrupt"].isNull() & (F.size(parsed["pair"]) == 2)
