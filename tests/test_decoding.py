"""Test strict payload decoding. All malformed payloads here are synthetic."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.operators import decoding
from clickloom.operators.log_health import profile_json_fields
from clickloom.sources.avro import AVRO_FORMAT, read_avro_events, write_avro_events
from clickloom.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.rows import NOON, make_df

VALID_PAYLOAD = '{"userId":"u","eventType":"view","eventTime":1000}'


def records(spark, payloads):
    return make_df(
        spark,
        schemas.AD_RECORD,
        [(seq, NOON, "web", payload) for seq, payload in enumerate(payloads)],
    )


def index_by_payload(decoded_df, *columns):
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in collect_sorted_rows(decoded_df.select("payload", *columns))
    }


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_shopper_payloads_get_first_applicable_reject_reason(spark):
    not_single_object = [
        "",
        " ",
        "null",
        "5",
        f"[{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD} x",
        f"{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD[:-1],
    ]
    nonstandard_json = [
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("}", ",}"),
        VALID_PAYLOAD.replace("view", "vi\tew"),
        '{"x":NaN}',
    ]
    invalid_event_times = [
        '"1000"',
        '""',
        "1000.0",
        "1e3",
        "01",
        "true",
        "[1]",
        "{}",
        '{"a":1,"a":2}',
        str(2**63),
    ]
    expected = {
        VALID_PAYLOAD: None,
        f" \n{VALID_PAYLOAD}\r\n": None,
        '{"userId":"","eventTime":-5,"x":{"a":1,"a":2}}': None,
        '{"userId":"u","eventType":"view"}': "missing_time",
        '{"userId":"u","eventTime":null,"EventTime":1}': "missing_time",
        '{"userid":"u","eventTime":1000}': "missing_user",
        "{}": "missing_user",
        f'{VALID_PAYLOAD},{{"_seal":"0"}}]': "malformed",
        '{"eventTime":"1000"}': "malformed",
        **dict.fromkeys([*not_single_object, *nonstandard_json], "malformed"),
        **{
            VALID_PAYLOAD.replace("1000", event_time): "malformed"
            for event_time in invalid_event_times
        },
    }
    assert (
        index_by_payload(
            decoding.decode_shopper_records(records(spark, expected)), "reject_reason"
        )
        == expected
    )


def test_valid_shopper_payloads_are_parsed_and_classified(spark):
    expected_ts = utc_datetime(1970, 1, 1, 0, 0, 1)
    expected = {
        VALID_PAYLOAD: ("u", "view", 1000, expected_ts, True, False),
        '{"eventTime":1000,"userId":42,"eventType":"CLICK"}': (
            "42",
            "CLICK",
            1000,
            expected_ts,
            False,
            True,
        ),
        '{"userId":"\\u00e9","eventType":"view ","eventTime":1000}': (
            "é",
            "view ",
            1000,
            expected_ts,
            False,
            False,
        ),
        f'{{"userId":"u","eventTime":{2**63 - 1}}}': (
            "u",
            None,
            2**63 - 1,
            None,
            False,
            False,
        ),
        '{"userId":"u","eventType":"view"}': (None,) * 6,
    }
    decoded_df = decoding.decode_shopper_records(records(spark, expected))
    assert (
        index_by_payload(
            decoded_df,
            "user_id",
            "event_type",
            "event_time",
            "ts",
            "is_view",
            "is_click",
        )
        == expected
    )


def test_numeric_user_id_preserves_original_literal(spark):
    other_fields = '"note":"\\":1.5","at":[2.5,{"x":1e3}],"eventTime":1'
    numeric_literals = ["12345678.5", "1.50", "1.5", "-0.0", "1E+2", "9" * 30]
    expected = {
        f'{{{other_fields},"userId" : {number}}}': number for number in numeric_literals
    }
    expected |= {
        f'{{{other_fields},"userId":{number}}}': None
        for number in ["01.5", "1.", "1.5.5", "1e", "1.5x"]
    }
    assert (
        index_by_payload(
            decoding.decode_shopper_records(records(spark, expected)), "user_id"
        )
        == expected
    )


def test_strict_mode_raises_on_invalid_record(spark):
    assert collect_sorted_rows(
        decoding.decode_shopper_records(
            records(spark, [VALID_PAYLOAD]), strict=True
        ).select("user_id")
    ) == [("u",)]
    with pytest.raises(PySparkException, match="Record 1 is rejected: missing_user"):
        decoding.decode_shopper_records(
            records(spark, [VALID_PAYLOAD, "{}"]), strict=True
        ).select("seq").collect()


def test_parses_only_rfc_3339_timestamps(spark):
    valid_timestamps = {
        "2025-05-01T10:00:00Z": utc_datetime(2025, 5, 1, 10),
        "2025-05-01t10:00:00.5z": utc_datetime(2025, 5, 1, 10, 0, 0, 500_000),
        "2025-05-01T10:00:00.123456789Z": utc_datetime(2025, 5, 1, 10, 0, 0, 123_456),
        "2025-05-01T01:00:00+05:30": utc_datetime(2025, 4, 30, 19, 30),
        "2024-02-29T23:00:00-23:59": utc_datetime(2024, 3, 1, 22, 59),
        "2016-12-31T23:59:60Z": utc_datetime(2017, 1, 1),
        "2016-12-31T15:59:60.5-08:00": utc_datetime(2017, 1, 1, 0, 0, 0, 500_000),
    }
    invalid_timestamps = [
        "2025-02-29T10:00:00Z",
        "2025-05-01T24:00:00Z",
        "2025-05-01T10:00:00",
        "2025-05-01 10:00:00Z",
        "",
    ]
    invalid_timestamps += [
        "2025-05-01T10:00Z",
        "2025-05-01T10:00:00+0530",
        "2025-05-01T10:00:00.Z",
        "2025-05-01T10:00:00Z\n",
        17,
    ]
    invalid_timestamps += ["2025-05-01T10:00:60Z", "2016-12-31T23:59:61Z"]
    expected = {
        json.dumps({"timestamp": text}): valid_timestamps.get(text)
        for text in [*valid_timestamps, *invalid_timestamps]
    }
    assert (
        index_by_payload(decoding.decode_ad_records(records(spark, expected)), "ts")
        == expected
    )


def test_invalid_ad_field_does_not_affect_other_fields(spark):
    payloads = [
        '{"context":"{\\"page\\":\\"x\\"}","user_id":7}',
        '{"context":[{"page":"x"}],"user_id":{"b": [1, true], "a": null}}',
        '{"context":{"page":"old","device":null,"page":3},"user_id":false}',
        '{"context":{},"user_id":" "}',
    ]
    flattened_df = decoding.flatten_context(
        decoding.decode_ad_records(records(spark, payloads))
    )
    assert collect_sorted_rows(
        flattened_df.select("seq", "user_id", "page", "context_size")
    ) == [
        (0, "7", None, None),
        (1, '{"b":[1,true],"a":null}', None, None),
        (2, "false", "3", 2),
        (3, " ", None, 0),
    ]


def test_filtering_does_not_duplicate_json_parsing(spark, awkward_dir):
    valid_df = decoding.accepted(
        decoding.decode_ad_records(read_table(spark, awkward_dir, "ad_log"))
    )
    assert (
        valid_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_field_profile_distinguishes_types_and_uses_last_duplicate_key(spark):
    payloads = [
        '{"a":1,"a":"1","\\u0062":"true","":{"x":1,"x":2},"q\\" ":[],"n":null,"e":-1e400,"s":""}',
        "{}",
        "[1]",
    ]
    assert collect_sorted_rows(
        profile_json_fields(records(spark, payloads)).select(
            "field_name", "json_type", "record_count"
        )
    ) == [
        ("", "object", 1),
        ("a", "string", 1),
        ("b", "string", 1),
        ("e", "number", 1),
        ("n", "null", 1),
        ('q" ', "array", 1),
        ("s", "string", 1),
    ]


def test_avro_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "ad_events")
    write_avro_events(events_df, str(tmp_path / "feed"))
    decoded_df = read_avro_events(spark, str(tmp_path / "feed"))
    assert decoded_df.dtypes == events_df.dtypes
    context_entries = F.sort_array(F.map_entries("context"))
    assert collect_sorted_rows(
        decoded_df.withColumn("context", context_entries)
    ) == collect_sorted_rows(events_df.withColumn("context", context_entries))


def test_reads_avro_with_different_writer_schema(spark, tmp_path):
    fields = [{"name": "sdk", "type": "string"}, {"name": "user_id", "type": "string"}]
    fields.append(
        {
            "name": "timestamp",
            "type": {"type": "long", "logicalType": "timestamp-millis"},
        }
    )
    source_df = make_df(
        spark, "sdk STRING, user_id STRING, timestamp TIMESTAMP", [("5.2", "u", NOON)]
    )
    writer_schema = json.dumps({"type": "record", "name": "Old", "fields": fields})
    source_df.write.format(AVRO_FORMAT).option("avroSchema", writer_schema).save(
        str(tmp_path / "feed" / "old")
    )

    stream_writer = read_avro_events(
        spark, str(tmp_path / "feed"), streaming=True
    ).writeStream.trigger(availableNow=True)
    stream_writer.start(
        str(tmp_path / "events"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()

    decoded_df = spark.read.parquet(str(tmp_path / "events"))
    assert collect_sorted_rows(
        decoded_df.filter("arrival_ts IS NOT NULL").select("user_id", "ts", "context")
    ) == [("u", NOON, None)]
