"""Queries for event log publishing, decoding, validation and monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.domain import CAMPAIGN_KEY, DEFAULT_STREAM
from clickloom.functions.times import DAY, as_utc, utc_midnight
from clickloom.jobs import publishing, retention
from clickloom.operators import decoding, log_health
from clickloom.plans.dates import UNREAD_BULK_PERIOD
from clickloom.plans.shared_sql import (
    AD_REJECT_REASON_SQL,
    AD_RECORDS_CTE,
    SHOPPER_RECORDS_CTE,
)
from clickloom.runtime import new_workspace_path
from clickloom.sources.avro import UNKNOWN_SCHEMA, decode_avro_records
from clickloom.sources.log import ShardedLog
from clickloom.sources.tables import read_table, read_tables

_KEY_HASH = "('0x' || left(md5(partition_key), 8))::BIGINT"


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write publish calls to a sharded log and return the accepted records with their shard and per-key position."""
    calls = read_table(spark, data_dir, "publish_calls")
    accepted = publishing.publish_events(
        calls, new_workspace_path(spark, "log"), period=UNREAD_BULK_PERIOD
    ).accepted
    return publishing.with_key_positions(accepted).select(
        F.col("seq").alias("call_id"),
        "stream_name",
        "partition_key",
        "payload",
        "key_position",
        "shard",
    )


PUBLISH_EVENTS_JOB_SQL = f"""
WITH records AS (
    SELECT * REPLACE (coalesce(nullif(partition_key, ''), 'user-1') AS partition_key)
    FROM publish_calls WHERE stream_name <> '' AND payload <> '')
SELECT call_id, stream_name, partition_key, payload,
       row_number() OVER (PARTITION BY stream_name, partition_key ORDER BY received_ts, call_id) AS key_position,
       ({_KEY_HASH} * 3) >> 32 AS shard
FROM records
"""


def ingest_ad_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid ad payloads into a log keyed by campaign and return each record's shard or reject reason."""
    records = read_table(spark, data_dir, "ad_log")
    result = publishing.ingest_ad_events(
        records, new_workspace_path(spark, "ad-log"), period=UNREAD_BULK_PERIOD
    )
    return result.combined().select(
        "seq", "reject_reason", *CAMPAIGN_KEY, "partition_key", "shard"
    )


INGEST_AD_EVENTS_JOB_SQL = f"""
WITH {AD_RECORDS_CTE},
keyed AS (
    SELECT seq, tenant_id, nullif(campaign_id, '') AS campaign_id,
           sha256(to_json([tenant_id, nullif(campaign_id, '')])::VARCHAR) AS partition_key
    FROM ad_records WHERE reject_reason IS NULL)
SELECT seq, reject_reason, keyed.tenant_id, keyed.campaign_id, partition_key, ({_KEY_HASH} * 3) >> 32 AS shard
FROM ad_records LEFT JOIN keyed USING (seq)
"""


def decode_shopper_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each shopper record into a typed event with a timestamp and view/click flags, or a reject reason."""
    return decoding.decode_shopper_records(
        read_table(spark, data_dir, "shopper_log")
    ).select(
        "seq",
        "reject_reason",
        "user_id",
        "event_type",
        "event_time",
        "ts",
        "is_view",
        "is_click",
    )


DECODE_SHOPPER_EVENTS_SQL = f"""
WITH {SHOPPER_RECORDS_CTE}
SELECT seq, reject_reason, user_id, event_type, event_time, epoch_ms(event_time)::TIMESTAMPTZ AS ts,
       if(reject_reason IS NULL, lower(event_type) IS NOT DISTINCT FROM 'view', NULL) AS is_view,
       if(reject_reason IS NULL, lower(event_type) IS NOT DISTINCT FROM 'click', NULL) AS is_click
FROM shopper_records
"""


def decode_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed ad payloads into typed columns with UTC timestamps and flattened context."""
    decoded = decoding.decode_ad_records(read_table(spark, data_dir, "ad_log"))
    return decoding.flatten_context(
        decoded.filter(~F.col("reject_reason").eqNullSafe(decoding.MALFORMED))
    )


DECODE_AD_EVENTS_SQL = f"""
WITH {AD_RECORDS_CTE}
SELECT seq, tenant_id, campaign_id, user_id, session_id, product_id, event_type, ts,
       body ->> '$.context.page' AS page, body ->> '$.context.device' AS device,
       body ->> '$.context.referrer' AS referrer,
       if(json_type(body, 'context') = 'OBJECT', len(json_keys(body, 'context')), NULL) AS context_size
FROM ad_records WHERE body IS NOT NULL
"""


def decode_avro_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode readable Avro records into a common set of typed columns, regardless of writer schema."""
    decoded = decode_avro_records(
        *read_tables(spark, data_dir, "ad_avro_log", "avro_schemas")
    )
    is_unreadable = F.col("reject_reason").isin(UNKNOWN_SCHEMA, decoding.MALFORMED)
    return decoding.flatten_context(
        decoded.filter(~F.coalesce(is_unreadable, F.lit(False)))
    )


def log_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches, applying 7-day retention after each, and report expired and retained records per shard."""
    records = read_table(spark, data_dir, "shopper_log")
    shard_key = ["stream_name", "shard"]
    log = ShardedLog(spark, new_workspace_path(spark, "retained-log"), DAY)
    first_trim_ts = as_utc("2025-05-20T12:30")
    second_trim_ts = as_utc("2025-05-31T12:30")
    log.append(records.filter(F.col("arrival_ts") < first_trim_ts))
    first_expired = retention.trim_log(log, first_trim_ts).withColumnRenamed(
        "expired", "expired_first"
    )
    log.append(records.filter(F.col("arrival_ts") >= first_trim_ts))
    second_expired = retention.trim_log(log, second_trim_ts).withColumnRenamed(
        "expired", "expired_second"
    )
    report = first_expired.join(second_expired, shard_key, "full").join(
        retention.retained_per_shard(log), shard_key, "full"
    )
    return report.fillna(
        0, ["expired_first", "expired_second", "kept_records", "kept_bytes"]
    )


LOG_RETENTION_JOB_SQL = """
SELECT stream_name, shard, count(*) FILTER (early) AS expired_first,
       count(*) FILTER (NOT early AND NOT kept) AS expired_second, count(*) FILTER (kept) AS kept_records,
       coalesce(sum(strlen(payload)) FILTER (kept), 0)::BIGINT AS kept_bytes, min(seq) FILTER (kept) AS first_seq,
       max(seq) FILTER (kept) AS last_seq, min(arrival_ts) FILTER (kept) AS oldest_arrival
FROM (SELECT *, arrival_ts < '2025-05-13 12:30:00' AS early, arrival_ts >= '2025-05-24 12:30:00' AS kept
      FROM shopper_log)
GROUP BY ALL
"""


def validate_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split typed ad events into valid and quarantine tables and summarize the results per tenant and day."""
    workspace = new_workspace_path(spark, "validation")
    events = read_table(spark, data_dir, "ad_events")
    result = publishing.validate_events(
        events, f"{workspace}/valid", f"{workspace}/quarantine"
    )
    return log_health.summarize_validation_results(result.combined())


VALIDATE_AD_EVENTS_SQL = f"""
WITH counts AS (
    SELECT coalesce(tenant_id, '') AS tenant, arrival_ts::DATE AS arrival_date,
           coalesce({AD_REJECT_REASON_SQL}, 'valid') AS verdict, count(*) AS event_count
    FROM ad_events GROUP BY ALL)
SELECT tenant AS tenant_id, arrival_date, verdict, event_count,
       event_count / sum(event_count) OVER (PARTITION BY tenant, arrival_date) AS day_share
FROM counts
"""


def replay_log_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one month of the shopper stream, numbering records in sequence order within each shard."""
    log = read_table(spark, data_dir, "shopper_log")
    return log_health.replay_stream(
        log,
        DEFAULT_STREAM,
        utc_midnight(date(2025, 4, 20)),
        utc_midnight(date(2025, 5, 20)),
    )


REPLAY_LOG_RANGE_SQL = """
SELECT seq, shard, arrival_ts, partition_key, payload,
       row_number() OVER (PARTITION BY shard ORDER BY seq) AS replay_position
FROM shopper_log
WHERE stream_name = 'input-event-stream' AND arrival_ts >= '2025-04-20' AND arrival_ts < '2025-05-20'
"""


def watermark_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopper events that arrive behind their shard's 10-second watermark, with their lateness."""
    return log_health.find_late_events(read_table(spark, data_dir, "shopper_events"))


WATERMARK_LATE_EVENTS_SQL = """
WITH marked AS (
    SELECT *, max(event_time) OVER (PARTITION BY shard ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark_ms
    FROM (SELECT DISTINCT seq, shard, event_time FROM shopper_events WHERE event_time IS NOT NULL))
SELECT *, watermark_ms - event_time AS late_by_ms FROM marked WHERE event_time < watermark_ms
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and JSON types per producer to detect schema drift."""
    return log_health.profile_json_fields(read_table(spark, data_dir, "ad_log"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {AD_RECORDS_CTE}
SELECT coalesce(producer, '') AS producer, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS record_count, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
       field.key IN ('tenant_id', 'campaign_id', 'user_id', 'session_id', 'product_id', 'timestamp',
                     'event_type', 'context') AS in_schema
FROM ad_bodies, json_each(body) field GROUP BY ALL
"""


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and peak per-second throughput per shard for capacity planning."""
    return log_health.compute_hourly_throughput(
        read_table(spark, data_dir, "shopper_log")
    )


SHARD_THROUGHPUT_SQL = """
WITH records AS (
    SELECT *, count(*) OVER same_second AS second_records, sum(strlen(payload)) OVER same_second AS second_bytes
    FROM shopper_log WINDOW same_second AS (PARTITION BY stream_name, shard, date_trunc('second', arrival_ts)))
SELECT stream_name, shard, date_trunc('hour', arrival_ts) AS hour_start, count(*) AS record_count,
       sum(strlen(payload))::BIGINT AS payload_bytes, count(DISTINCT partition_key) AS key_count,
       max(second_records) AS peak_records, max(second_bytes)::BIGINT AS peak_bytes
FROM records GROUP BY ALL
"""


def shard_balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's load distribution across 3, 6, 12 and 24 shards."""
    return log_health.estimate_shard_load(read_table(spark, data_dir, "shopper_log"))


SHARD_BALANCE_PLAN_SQL = f"""
WITH layouts AS (SELECT shard_count, unnest(range(shard_count)) AS shard FROM unnest([3, 6, 12, 24]) t(shard_count)),
streams AS (SELECT stream_name, count(*) AS total FROM shopper_log GROUP BY ALL)
SELECT streams.stream_name, shard_count, layouts.shard, count(seq) AS record_count,
       count(DISTINCT partition_key) AS key_count, count(seq) * shard_count / any_value(total) AS load_ratio
FROM streams CROSS JOIN layouts
LEFT JOIN shopper_log log ON log.stream_name = streams.stream_name AND ({_KEY_HASH} * shard_count) >> 32 = layouts.shard
GROUP BY 1, 2, 3
"""


def retry_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from producer retries inflate each campaign's impression and click counts."""
    return log_health.compute_retry_inflation(read_table(spark, data_dir, "ad_events"))


RETRY_INFLATION_REPORT_SQL = """
WITH distinct_events AS (
    SELECT tenant_id, campaign_id, user_id, session_id, product_id, ts, event_type, count(*) AS copies FROM ad_events
    WHERE event_type IN ('AD_IMPRESSION', 'AD_CLICK')
      AND tenant_id IS NOT NULL AND campaign_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL)
SELECT tenant_id, campaign_id, event_type, sum(copies)::BIGINT AS row_count, count(*) AS event_count,
       count(*) FILTER (copies > 1) AS retried_events, max(copies) AS max_copies, avg(copies) AS inflation
FROM distinct_events GROUP BY ALL
"""


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partition keys that account for approximately 1% or more of their stream."""
    return log_health.find_hot_partition_keys(
        read_table(spark, data_dir, "shopper_log")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per tenant and week to tune the allowed lateness."""
    return log_health.estimate_arrival_lag(read_table(spark, data_dir, "ad_events"))
