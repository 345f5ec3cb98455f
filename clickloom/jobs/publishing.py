"""Ingestion jobs that publish payloads to the log and validate ad events."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import (
    CAMPAIGN_KEY,
    DEFAULT_PARTITION_KEY,
    DEFAULT_SHARDS,
    LOG_PERIOD,
)
from clickloom.functions.events import ad_event_reject_reason, is_null_or_empty
from clickloom.functions.sharding import campaign_partition_key
from clickloom.operators.decoding import accepted, decode_ad_records, rejected
from clickloom.operators.ordering import SlicedOrder
from clickloom.runtime import cached
from clickloom.sources.log import ShardedLog, with_shard
from clickloom.sources.tables import write_table

AD_STREAM = "ad-event-stream"


class PublishResult(NamedTuple):
    """Accepted and rejected rows, read back from storage. Rejected rows keep their data and add a `reject_reason`."""

    accepted: DataFrame
    rejected: DataFrame

    def combined(self) -> DataFrame:
        """Union the accepted and rejected rows, filling missing columns with nulls."""
        return self.accepted.unionByName(self.rejected, allowMissingColumns=True)


def publish_events(
    calls: DataFrame,
    log_dir: str,
    shard_count: int = DEFAULT_SHARDS,
    refused_dir: str | None = None,
    period: timedelta = LOG_PERIOD,
) -> PublishResult:
    """Append each publish call's payload to its target stream without parsing or modifying it.

    Calls without a partition key use the default key. Calls missing a stream or payload are quarantined
    in `refused_dir`, which defaults to a path under the log's `_refused` directory, hidden from consumers.
    """
    reject_reason = F.when(is_null_or_empty("stream_name"), "missing_stream").when(
        is_null_or_empty("payload"), "missing_payload"
    )
    validated = calls.withColumn("reject_reason", reject_reason)
    partition_key = F.when(
        is_null_or_empty("partition_key"), DEFAULT_PARTITION_KEY
    ).otherwise(F.col("partition_key"))
    records = accepted(validated).withColumn("partition_key", partition_key)
    records = records.withColumnsRenamed(
        {"call_id": "seq", "received_ts": "arrival_ts"}
    )
    log = ShardedLog(calls.sparkSession, log_dir, period)
    log.append(with_shard(records, shard_count), order=("arrival_ts", "seq"))
    return PublishResult(
        log.read(),
        _write_quarantine(validated, refused_dir or f"{log_dir}/_refused/calls"),
    )


def with_key_positions(records: DataFrame) -> DataFrame:
    """Add `key_position`, the 1-based row number in arrival order within each stream and partition key."""
    records_with_time = records.withColumn("time", F.unix_micros("arrival_ts"))
    order = SlicedOrder.of(
        records_with_time, ["stream_name", "partition_key"], "time", "seq"
    )
    return order.position(records_with_time, "key_position").drop("time")


def ingest_ad_events(
    records: DataFrame,
    log_dir: str,
    shard_count: int = DEFAULT_SHARDS,
    quarantine_dir: str | None = None,
    stream_name: str = AD_STREAM,
    period: timedelta = LOG_PERIOD,
) -> PublishResult:
    """Append valid ad event payloads to the log, sharded by tenant and campaign.

    Invalid records go to `quarantine_dir`, which defaults to a path under the log's `_refused` directory.
    """
    decoded = decode_ad_records(records).select(
        "seq", "arrival_ts", "payload", *CAMPAIGN_KEY, "reject_reason"
    )
    log = ShardedLog(records.sparkSession, log_dir, period)
    with cached(decoded) as validated:
        valid_events = accepted(validated).withColumn(
            "campaign_id", F.nullif("campaign_id", F.lit(""))
        )
        log.append(key_by_campaign(valid_events, shard_count, stream_name))
        quarantined = _write_quarantine(
            validated.drop(*CAMPAIGN_KEY),
            quarantine_dir or f"{log_dir}/_refused/ad_events",
        )
    published = log.read(
        schema=f"{schemas.LOG_RECORD}, tenant_id STRING, campaign_id STRING"
    )
    return PublishResult(
        published.filter(F.col("stream_name") == stream_name), quarantined
    )


def key_by_campaign(
    events: DataFrame, shard_count: int, stream_name: str = AD_STREAM
) -> DataFrame:
    """Add the stream name, a tenant/campaign partition key and its shard. Empty campaign IDs are treated as null."""
    partition_key = campaign_partition_key(
        F.col("tenant_id"), F.nullif("campaign_id", F.lit(""))
    )
    return with_shard(
        events.withColumns(
            {"stream_name": F.lit(stream_name), "partition_key": partition_key}
        ),
        shard_count,
    )


def validate_events(
    events: DataFrame, valid_dir: str, quarantine_dir: str
) -> PublishResult:
    """Split typed ad events into two new tables: valid events, and quarantined events with a `reject_reason`."""
    validated = events.withColumn("reject_reason", ad_event_reject_reason())
    return PublishResult(
        write_table(accepted(validated), valid_dir),
        write_table(rejected(validated), quarantine_dir),
    )


def _write_quarantine(validated: DataFrame, path: str) -> DataFrame:
    rejected(validated).write.mode("append").parquet(path)
    return validated.sparkSession.read.schema(validated.schema).parquet(path)
