"""Test Avro datum decoding: all types, all reject reasons, and parity with Avro's Java reader."""

import json
import struct

import pyarrow.parquet as pq
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from clickloom import schemas
from clickloom.operators.decoding import AD_TEXT_FIELDS
from clickloom.sources.avro import decode_avro_records
from clickloom.sources.tables import read_tables
from tests.compare import collect_sorted_rows
from tests.datums import encode_long, make_record_schema, encode_string
from tests.rows import NOON, make_df

RECURSIVE_SCHEMA = {
    "type": "record",
    "name": "x.Chain",
    "fields": [{"name": "next", "type": ["null", "x.Chain"]}],
}
SCHEMA = make_record_schema(
    flag="boolean",
    tenant_id="string",
    skipped={
        "type": "array",
        "items": [
            "float",
            "double",
            {"type": "fixed", "name": "Two", "size": 2},
            RECURSIVE_SCHEMA,
        ],
    },
    nothing={"type": "array", "items": "null"},
    user_id="int",
    event_type={
        "type": "enum",
        "name": "Kind",
        "symbols": ["PRODUCT_VIEW", "AD_CLICK", "OTHER"],
    },
    timestamp={"type": "long", "logicalType": "timestamp-millis"},
    context={"type": "map", "values": ["string", "null"]},
)
ENCODED_FLOATS = (
    encode_long(0) + struct.pack("<f", 1) + encode_long(1) + struct.pack("<d", 2)
)
ENCODED_FIXED_AND_CHAIN = (
    encode_long(2) + b"xy" + encode_long(3) + encode_long(1) + encode_long(0)
)
ENCODED_FIELDS = {
    "flag": b"\x01",
    "tenant_id": encode_string("é"),
    "skipped": encode_long(-2)
    + encode_long(len(ENCODED_FLOATS))
    + ENCODED_FLOATS
    + encode_long(2)
    + ENCODED_FIXED_AND_CHAIN
    + encode_long(0),
    "nothing": encode_long(2**60) + encode_long(0),
    "user_id": encode_long(-7),
    "event_type": encode_long(0),
    "timestamp": encode_long(int(NOON.timestamp() * 1000)),
    "context": encode_long(1)
    + encode_string("page")
    + encode_long(0)
    + encode_string("home")
    + encode_long(1)
    + encode_string("slot")
    + encode_long(1)
    + encode_long(0),
}


def make_datum(**overrides: bytes) -> bytes:
    return b"".join((ENCODED_FIELDS | overrides).values())


def decode(spark, records):
    rows = [
        (seq, NOON, schema_id, payload)
        for seq, (schema_id, payload) in enumerate(records)
    ]
    writer_schemas_df = make_df(spark, schemas.WRITER_SCHEMA, [(1, SCHEMA)])
    return decode_avro_records(
        make_df(spark, schemas.AVRO_RECORD, rows), writer_schemas_df
    )


def test_resolves_fields_by_name_and_skips_unknown_fields(spark):
    event_df = decode(spark, [(1, make_datum())]).select(
        "tenant_id", "user_id", "session_id", "event_type", "ts", "context"
    )
    assert collect_sorted_rows(event_df) == [
        ("é", "-7", None, "PRODUCT_VIEW", NOON, [("page", "home"), ("slot", None)])
    ]


def test_records_get_first_applicable_reject_reason(spark):
    # Deliberately corrupted datums.
    malformed = [make_datum()[:size] for size in range(len(make_datum()))] + [
        make_datum() + b"\x00",
        None,
        b'{"tenant_id":"t"}',
    ]
    malformed += [
        make_datum(flag=b"\x02"),
        make_datum(tenant_id=encode_long(1) + b"\xff"),
        make_datum(tenant_id=encode_long(-1)),
    ]
    malformed += [
        make_datum(user_id=encode_long(2**31)),
        make_datum(timestamp=b"\x80" * 10 + b"\x00"),
    ]
    malformed += [make_datum(event_type=encode_long(index)) for index in (-1, 3)]
    malformed += [
        make_datum(
            skipped=encode_long(-2) + encode_long(1) + ENCODED_FLOATS + encode_long(0)
        )
    ]
    expected_reasons = {(1, payload): "malformed" for payload in malformed} | {
        (1, make_datum()): None,
        (2, make_datum()): "unknown_schema",
        (None, b""): "unknown_schema",
        (1, make_datum(tenant_id=encode_string(""))): "missing_tenant",
        (1, make_datum(timestamp=encode_long(2**62))): "missing_time",
        (1, make_datum(event_type=encode_long(2))): "unknown_type",
        (1, make_datum(event_type=encode_long(1))): "missing_campaign",
    }
    assert collect_sorted_rows(
        decode(spark, expected_reasons).select("seq", "reject_reason")
    ) == list(enumerate(expected_reasons.values()))


def test_decoded_sample_records_match_java_avro_reader(spark, data_root):
    avro = spark._jvm.org.apache.avro
    data_dir = data_root / "sf0.001"
    readers = {
        row["schema_id"]: avro.generic.GenericDatumReader(
            avro.Schema.Parser().parse(row["schema_json"])
        )
        for row in pq.read_table(data_dir / "avro_schemas.parquet").to_pylist()
    }
    decoded_df = decode_avro_records(
        *read_tables(spark, str(data_dir), "ad_avro_log", "avro_schemas")
    )
    for row in decoded_df.filter(
        "reject_reason IS DISTINCT FROM 'unknown_schema'"
    ).collect():
        decoder = avro.io.DecoderFactory.get().binaryDecoder(row.payload, None)
        try:
            record_json = readers[row.schema_id].read(None, decoder).toString()
        except (Py4JError, PySparkException):
            record_json = None
        if record_json and decoder.isEnd() and "�" not in record_json:
            assert [row[name] for name in AD_TEXT_FIELDS] == list(
                map(json.loads(record_json).get, AD_TEXT_FIELDS)
            )
        else:
            assert row.reject_reason == "malformed"
