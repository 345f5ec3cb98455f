"""Strict parsing of JSON payloads and their timestamps."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"

_HOURS_MINUTES_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = rf"\A\d{{4}}-\d\d-\d\d[Tt]{_HOURS_MINUTES_PATTERN}:([0-5]\d|60)(\.\d+)?([Zz]|[+-]{_HOURS_MINUTES_PATTERN})\z"

# Match a numeric field value with a fraction or exponent. The second pattern also captures the preceding text.
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_FLOAT_VALUE_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})'


def _parse_json_object(
    payload: Column, object_type: str, preprocess: Callable[[Column], Column]
) -> Column:
    """Apply `preprocess` and parse the result, returning null unless it is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array and followed by a sentinel derived from the payload's hash. The sentinel is parsed
    as the second element only if the payload was a single complete value.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped_json = F.concat(
        F.lit("["),
        preprocess(payload),
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        F.lit('"}]'),
    )
    parsed = F.array(
        F.from_json(wrapped_json, f"ARRAY<{object_type}>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(
        parsed,
        lambda pair: F.when(
            F.get(pair, 1)[_SENTINEL_FIELD] == sentinel, F.get(pair, 0)
        ),
    )[0]


def parse_json_record(payload: Column, fields: str) -> Column:
    """Strictly parse a JSON object into a struct of the declared `fields`, or null if it is malformed.

    Unknown fields are ignored, and a type mismatch nulls only the affected field. Numbers read as
    strings keep their original formatting. Floats are quoted before parsing because `from_json`
    would otherwise reformat them as doubles.
    """

    def quote_floats(text: Column) -> Column:
        may_contain_float = text.rlike(r':(?<=["\s]:)\s*+-?\d++[.eE]')
        return F.when(
            may_contain_float,
            F.regexp_replace(text, _NEXT_FLOAT_VALUE_PATTERN, '$1"$2"'),
        ).otherwise(text)

    return _parse_json_object(
        payload, f"STRUCT<{fields}, {_SENTINEL_FIELD} STRING>", quote_floats
    )


def infer_json_field_types(payload: Column) -> Column:
    """Return the top-level fields of a strictly parsed JSON object as an array of (`field_name`, `json_type`).

    When read as strings, "5" and 5 are indistinguishable. Adding a space after every quote preserves
    the structure and makes strings the only values with a leading space. The padding is then removed
    from the field names.
    """

    def describe_field(entry: Column) -> Column:
        first_char = F.left(entry["value"], F.lit(1))
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == " ", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.replace(F.substr(entry["key"], F.lit(2)), F.lit('" '), F.lit('"'))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def pad_quotes(text: Column) -> Column:
        return F.replace(text, F.lit('"'), F.lit('" '))

    parsed = F.array(_parse_json_object(payload, "MAP<STRING,STRING>", pad_quotes))
    return F.transform(
        parsed,
        lambda fields: F.transform(
            F.map_entries(deduplicate_json_keys(fields)), describe_field
        ),
    )[0]


def deduplicate_json_keys(json_map: Column) -> Column:
    """Keep the last value for each key in a parsed JSON object, since `from_json` retains duplicates."""
    keys = F.map_keys(json_map)
    last_entries = F.filter(
        F.map_entries(json_map),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(json_map)


def parse_rfc3339_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats and invalid dates.

    A leap second is valid only at the end of a UTC day and maps to the following second.
    """
    is_utc = F.right(text, F.lit(1)).isin("Z", "z")
    zone = F.when(is_utc, "+00:00").otherwise(F.right(text, F.lit(6)))
    time_part = text.substr(
        F.lit(12), F.length(text) - F.when(is_utc, 12).otherwise(17)
    )
    is_leap_second = text.substr(18, 2) == "60"
    time_part = F.when(is_leap_second, F.overlay(time_part, F.lit("59"), 7)).otherwise(
        time_part
    )
    local_ts = F.concat(text.substr(1, 10), F.lit("T"), time_part, F.lit("Z")).try_cast(
        "timestamp"
    )
    offset_minutes = zone.substr(2, 2).try_cast("long") * 60 + zone.substr(
        5, 2
    ).try_cast("long")
    offset_micros = (
        F.when(zone.startswith("-"), -offset_minutes).otherwise(offset_minutes)
        * 60_000_000
    )
    epoch_micros = (
        F.unix_micros(local_ts)
        - offset_micros
        + is_leap_second.cast("long") * 1_000_000
    )
    fallback_ts = F.when(
        ~is_leap_second | (F.pmod(epoch_micros, F.lit(86_400_000_000)) < 1_000_000),
        F.timestamp_micros(epoch_micros),
    )
    # A plain cast handles everything except leap seconds, lowercase letters and offsets beyond 18 hours.
    parsed_ts = F.coalesce(text.try_cast("timestamp"), fallback_ts)
    return F.when(text.rlike(_RFC_3339_PATTERN), parsed_ts)
