"""Avro support for ad events, delivered either in container files or as one datum per log record."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.functions.datums import Instant, Reader, read_datum, build_reader
from clickloom.functions.events import ad_event_reject_reason
from clickloom.functions.times import FIRST_MILLI, LAST_MILLI
from clickloom.operators.decoding import AD_TEXT_FIELDS, MALFORMED
from clickloom.runtime import spread

UNKNOWN_SCHEMA = "unknown_schema"
# Capped because all writer schemas are shipped to every task.
MAX_WRITER_SCHEMAS = 10_000

# Spark ships this reader; only its short name "avro" needs an extra module.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_TIMESTAMP_TYPE = {"type": "long", "logicalType": "timestamp-micros"}
_FIELD_TYPES = {
    "seq": "long",
    "arrival_ts": _TIMESTAMP_TYPE,
    "tenant_id": "string",
    "campaign_id": "string",
    "user_id": "string",
    "session_id": "string",
    "product_id": "string",
    "timestamp": _TIMESTAMP_TYPE,
    "event_type": "string",
    "context": {"type": "map", "values": ["null", "string"]},
    "amount": {"type": "bytes", "logicalType": "decimal", "precision": 18, "scale": 2},
}

# Schema for producers. Every field is nullable because validation is a separate step.
AD_EVENT_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "AdEvent",
        "namespace": "clickloom",
        "fields": [
            {"name": name, "type": ["null", avro_type], "default": None}
            for name, avro_type in _FIELD_TYPES.items()
        ],
    }
)


def decode_avro_records(
    records: DataFrame, writer_schemas: DataFrame, column: str = "payload"
) -> DataFrame:
    """Decode each Avro payload, adding the same eight ad event columns and `reject_reason` as JSON decoding.

    Each record's schema is looked up in `writer_schemas` by `schema_id`. Fields are matched by name:
    missing fields are null, unknown fields are ignored, and numbers in text fields are cast to strings.
    A payload is malformed unless it contains exactly one valid datum for its schema. Timestamps
    outside the years 1 to 9999 are treated as missing.
    """
    schemas_by_id = dict(
        writer_schemas.select("schema_id", "schema_json")
        .limit(MAX_WRITER_SCHEMAS + 1)
        .collect()
    )
    if len(schemas_by_id) > MAX_WRITER_SCHEMAS:
        raise ValueError(f"There are more than {MAX_WRITER_SCHEMAS} writer schemas.")
    text_fields = dict.fromkeys([*AD_TEXT_FIELDS, "fault"], pa.string())
    decoded_type = pa.struct(
        {
            **text_fields,
            "context": pa.map_(pa.string(), pa.string()),
            "micros": pa.int64(),
        }
    )

    @F.arrow_udf(
        ", ".join(
            [
                *(f"{name} STRING" for name in text_fields),
                "context MAP<STRING,STRING>, micros BIGINT",
            ]
        )
    )
    def decode_payloads(schema_ids: pa.Array, payloads: pa.Array) -> pa.Array:
        ids = schema_ids.to_pylist()
        readers = {
            id_: build_reader(json.loads(schemas_by_id[id_]))
            for id_ in schemas_by_id.keys() & ids
        }
        return pa.array(
            list(map(_decode_ad_event, map(readers.get, ids), payloads.to_pylist())),
            decoded_type,
        )

    decoded = F.col("_body")
    return (
        spread(records)
        .withColumn("_body", decode_payloads("schema_id", column))
        .withColumns({name: decoded[name] for name in (*AD_TEXT_FIELDS, "context")})
        .withColumn("ts", F.timestamp_micros(decoded["micros"]))
        .withColumn(
            "reject_reason", F.coalesce(decoded["fault"], ad_event_reject_reason())
        )
        .drop("_body")
    )


def read_avro_events(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read Avro files as typed ad events with the same schema as decoded JSON payloads.

    Each file embeds its writer schema, so schemas may vary by producer: fields are matched by name,
    missing fields are null, unknown fields are ignored, and timestamps may be in milliseconds.
    A missing `arrival_ts` defaults to the file's modification time.
    """
    read_schema = schemas.AD_EVENT.replace(" ts TIMESTAMP", " timestamp TIMESTAMP")
    reader = spark.readStream if streaming else spark.read
    raw_events = (
        reader.format(AVRO_FORMAT)
        .schema(read_schema)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    arrival_ts = F.coalesce("arrival_ts", "_metadata.file_modification_time")
    events = raw_events.withColumn("arrival_ts", arrival_ts).withColumnRenamed(
        "timestamp", "ts"
    )
    return events.select(*StructType.fromDDL(schemas.AD_EVENT).names)


def write_avro_events(events: DataFrame, path: str) -> None:
    """Write typed ad events to a new directory of Avro files using the producer schema."""
    writer = (
        events.withColumnRenamed("ts", "timestamp")
        .select(*_FIELD_TYPES)
        .write.format(AVRO_FORMAT)
    )
    writer.option("avroSchema", AD_EVENT_AVRO_SCHEMA).save(path)


def _decode_ad_event(reader: Reader | None, payload: bytes | None) -> dict:
    if reader is None:
        return {"fault": UNKNOWN_SCHEMA}
    try:
        record = read_datum(reader, payload or b"")
    except ValueError:
        return {"fault": MALFORMED}
    record = record if isinstance(record, dict) else {}
    event = {name: _coerce_to_string(record.get(name)) for name in AD_TEXT_FIELDS}
    timestamp = record.get("timestamp")
    context = record.get("context")
    if (
        isinstance(timestamp, Instant)
        and FIRST_MILLI <= timestamp.micros // 1000 <= LAST_MILLI
    ):
        event["micros"] = timestamp.micros
    if isinstance(context, dict):
        event["context"] = [
            (key, _coerce_to_string(value)) for key, value in context.items()
        ]
    return event


def _coerce_to_string(value: object) -> str | None:
    return (
        value
        if isinstance(value, str)
        else json.dumps(value) if isinstance(value, int | float) else None
    )
