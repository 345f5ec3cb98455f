"""Decode the JSON payloads of log records into typed events. All functions support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import CONTEXT_FIELDS, JOURNEY_KEY
from clickloom.functions.events import ad_event_reject_reason, is_action
from clickloom.functions.payloads import (
    parse_json_record,
    deduplicate_json_keys,
    parse_rfc3339_timestamp,
)
from clickloom.functions.times import from_epoch_millis
from clickloom.runtime import spread

MALFORMED = "malformed"

AD_TEXT_FIELDS = (*JOURNEY_KEY, "product_id", "event_type")


def decode_shopper_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each `payload` as a shopper event, adding `reject_reason` and the fields of valid events.

    The fields are `user_id`, `event_type`, `event_time` (epoch milliseconds), its timestamp `ts`,
    `is_view` and `is_click`. With `strict`, the first invalid record fails the query instead.
    """
    time_type = F.coalesce(F.schema_of_variant(F.col("_body.eventTime")), F.lit("VOID"))
    # An object with duplicate keys cannot be parsed as a variant, so reparse the rare null case as a string.
    has_raw_time = parse_json_record(F.col("payload"), "eventTime STRING")[
        "eventTime"
    ].isNotNull()
    reason = (
        F.when(F.col("_body").isNull() | ~time_type.isin("BIGINT", "VOID"), MALFORMED)
        .when(F.col("_body.eventTime").isNull() & has_raw_time, MALFORMED)
        .when(F.col("_body.userId").isNull(), "missing_user")
        .when(time_type == "VOID", "missing_time")
    )
    if strict:
        message = F.format_string("Record %d is rejected: %s", "seq", reason)
        reason = F.when(reason.isNotNull(), F.raise_error(message)).cast("string")

    parsed = _add_column_evaluated_once(
        spread(records),
        "_body",
        parse_json_record(F.col("payload"), schemas.SHOPPER_PAYLOAD),
    )
    is_valid = F.col("reject_reason").isNull()
    fields = {
        "user_id": F.col("_body.userId"),
        "event_type": F.col("_body.eventType"),
        "event_time": F.col("_body.eventTime").try_cast("long"),
    }
    derived_fields = {
        "ts": from_epoch_millis("event_time"),
        "is_view": is_action("view"),
        "is_click": is_action("click"),
    }
    return (
        _add_column_evaluated_once(parsed, "reject_reason", reason)
        .withColumns({name: F.when(is_valid, value) for name, value in fields.items()})
        .withColumns(
            {name: F.when(is_valid, value) for name, value in derived_fields.items()}
        )
        .drop("_body")
    )


def decode_ad_records(records: DataFrame) -> DataFrame:
    """Parse each `payload` as an ad event, adding its eight fields and `reject_reason`.

    Rejected records that are not malformed keep any fields that were parsed successfully.
    """
    body = F.col("_body")
    fields = {name: body[name] for name in AD_TEXT_FIELDS}
    return (
        _add_column_evaluated_once(
            spread(records),
            "_body",
            parse_json_record(F.col("payload"), schemas.AD_PAYLOAD),
        )
        .withColumns({**fields, "context": deduplicate_json_keys(body["context"])})
        .transform(
            _add_column_evaluated_once, "ts", parse_rfc3339_timestamp(body["timestamp"])
        )
        .withColumn(
            "reject_reason",
            F.when(body.isNull(), MALFORMED).otherwise(ad_event_reject_reason()),
        )
        .drop("_body")
    )


def flatten_context(events: DataFrame) -> DataFrame:
    """Flatten ad events, replacing the `context` map with its known fields and `context_size`."""
    context = F.col("context")
    return events.select(
        "seq",
        *AD_TEXT_FIELDS,
        "ts",
        *(context[name].alias(name) for name in CONTEXT_FIELDS),
        F.array_size(F.map_keys(context)).alias("context_size"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without a `reject_reason`, dropping that column."""
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with a `reject_reason`."""
    return validated.filter(F.col("reject_reason").isNotNull())


def _add_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a single-row generator so downstream filters do not re-evaluate its expression."""
    return rows.withColumn(name, F.explode(F.array(value)))
