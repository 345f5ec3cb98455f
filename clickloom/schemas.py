"""Explicit schemas for the input tables and JSON payloads. Schema inference is never used."""

# Records of the sharded log. `seq` is unique and `arrival_ts` is the ingestion time assigned by the log.
LOG_RECORD = "seq BIGINT, arrival_ts TIMESTAMP, stream_name STRING, shard INT, partition_key STRING, payload STRING"
AD_RECORD = "seq BIGINT, arrival_ts TIMESTAMP, producer STRING, payload STRING"
AVRO_RECORD = "seq BIGINT, arrival_ts TIMESTAMP, schema_id BIGINT, payload BINARY"
WRITER_SCHEMA = "schema_id BIGINT, schema_json STRING"
QUARANTINED_RECORD = (
    "seq BIGINT, arrival_ts TIMESTAMP, payload STRING, reject_reason STRING"
)
QUARANTINED_AD_RECORD = (
    f"{QUARANTINED_RECORD}, source_format STRING, schema_id BIGINT, avro_payload BINARY"
)
PUBLISH_CALL = "call_id BIGINT, received_ts TIMESTAMP, stream_name STRING, partition_key STRING, payload STRING"

# Payloads. `eventTime` is a VARIANT to distinguish a value of the wrong type from a missing one.
SHOPPER_PAYLOAD = "userId STRING, eventType STRING, eventTime VARIANT"
AD_PAYLOAD = (
    "tenant_id STRING, campaign_id STRING, user_id STRING, session_id STRING, product_id STRING, "
    "timestamp STRING, event_type STRING, context MAP<STRING,STRING>"
)
AD_PAYLOAD_FIELDS = tuple(field.split()[0] for field in AD_PAYLOAD.split(", "))

# Typed events. `ts` and `event_time` come from the device's clock.
SHOPPER_EVENT = "seq BIGINT, arrival_ts TIMESTAMP, shard INT, user_id STRING, event_type STRING, event_time BIGINT"
AD_EVENT = (
    "seq BIGINT, arrival_ts TIMESTAMP, tenant_id STRING, campaign_id STRING, user_id STRING, "
    "session_id STRING, product_id STRING, ts TIMESTAMP, event_type STRING, "
    "context MAP<STRING,STRING>, amount DECIMAL(18,2)"
)
# `seq` is only unique within a source format.
SOURCED_AD_EVENT = f"{AD_EVENT}, source_format STRING"
SITE_EVENT = "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING"

AD_SESSION = (
    "tenant_id STRING, user_id STRING, session_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
    "event_count BIGINT, impression_count BIGINT, click_count BIGINT, view_count BIGINT, cart_count BIGINT"
)
FACT = (
    "seq BIGINT, fact_type STRING, tenant_id STRING, campaign_id STRING, user_id STRING, session_id STRING, "
    "ts TIMESTAMP"
)
LIVE_FACT = (
    f"{FACT}, impression_seq BIGINT, impression_ts TIMESTAMP, clock_ts TIMESTAMP"
)
TOTAL_KEY = "grain STRING, tenant_id STRING, campaign_id STRING, window_start TIMESTAMP, metric_type STRING"
TOTAL = f"{TOTAL_KEY}, metric_value BIGINT"
METRIC = "tenant_id STRING, campaign_id STRING, metric_date DATE, metric_type STRING, metric_value BIGINT"
METRIC_UPDATE = f"update_id BIGINT, emitted_ts TIMESTAMP, {METRIC}"
INSIGHT_REQUEST = "request_id BIGINT, tenant_id STRING, campaign_id STRING, metric_type STRING, start_date DATE, end_date DATE"
ANALYST_STATEMENT = (
    "statement_id BIGINT, tenant_id STRING, start_date DATE, end_date DATE, sql_text STRING, "
    "parameters MAP<STRING,STRING>"
)
SPEND_LINE = "spend_id BIGINT, tenant_id STRING, campaign_id STRING, spend_date DATE, spend DECIMAL(18,2)"
TENANT_SETTINGS = "tenant_id STRING, recent_days INT, attribution_minutes INT, max_range_days INT, events_per_minute INT"

# Tables in a data directory, each stored as `<name>.parquet`.
TABLE_SCHEMAS = {
    "ad_avro_log": AVRO_RECORD,
    "ad_events": AD_EVENT,
    "ad_log": AD_RECORD,
    "analyst_statements": ANALYST_STATEMENT,
    "avro_schemas": WRITER_SCHEMA,
    "campaign_spend": SPEND_LINE,
    "events": SITE_EVENT,
    "insight_requests": INSIGHT_REQUEST,
    "metric_updates": METRIC_UPDATE,
    "publish_calls": PUBLISH_CALL,
    "recent_metrics": METRIC,
    "shopper_events": SHOPPER_EVENT,
    "shopper_log": LOG_RECORD,
    "tenant_settings": TENANT_SETTINGS,
}
