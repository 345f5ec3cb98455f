"""Encode Avro datums without an Avro library."""

import json
from datetime import timedelta

from clickloom.functions.times import EPOCH
from clickloom.operators.decoding import AD_TEXT_FIELDS


def encode_long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 0x7F:
        zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 0x7F | 0x80])
    return encoded + bytes([zigzag])


def encode_string(text: str) -> bytes:
    return encode_long(len(text.encode())) + text.encode()


def make_record_schema(**fields: object) -> str:
    field_schemas = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Event", "fields": field_schemas})


EVENT_SCHEMA = make_record_schema(
    **dict.fromkeys(AD_TEXT_FIELDS, ["null", "string"]),
    timestamp=[{"type": "long", "logicalType": "timestamp-micros"}, "null"],
)


def encode_event(event: dict) -> bytes:
    """Encode an ad event as an Avro datum using `EVENT_SCHEMA`."""
    encoded_fields = (
        (
            encode_long(0)
            if event.get(name) is None
            else encode_long(1) + encode_string(event[name])
        )
        for name in AD_TEXT_FIELDS
    )
    encoded_ts = (
        encode_long(1)
        if event["ts"] is None
        else encode_long(0)
        + encode_long((event["ts"] - EPOCH) // timedelta(microseconds=1))
    )
    return b"".join(encoded_fields) + encoded_ts
