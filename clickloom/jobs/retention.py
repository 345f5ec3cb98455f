"""Enforce a log's retention period and replay retained records."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.domain import LOG_RETENTION
from clickloom.operators.log_health import replay_stream
from clickloom.sources.log import ShardedLog


def trim_log(
    log: ShardedLog, now: datetime | None = None, retention: timedelta = LOG_RETENTION
) -> DataFrame:
    """Drop records that arrived more than `retention` before `now` and return the `expired` count per shard."""
    if retention < log.period:
        raise ValueError(
            f"The retention must be at least the log's period, {log.period}."
        )
    return log.trim((now or datetime.now(timezone.utc)) - retention)


def list_expired_folders(log: ShardedLog) -> list[str]:
    """List folders from earlier runs whose records have expired. The caller is responsible for deleting them."""
    return log.unused_folders()


def replay_log(
    log: ShardedLog, stream_name: str, start: datetime, end: datetime
) -> DataFrame:
    """Replay a stream's records that arrived in [start, end), ordered within each shard. Fails if any are missing."""
    return replay_stream(log.read(start, end), stream_name, start, end)


def retained_per_shard(log: ShardedLog) -> DataFrame:
    """Summarize the retained records per shard: count, payload bytes, sequence range and oldest arrival time."""
    return (
        log.read()
        .groupBy("stream_name", "shard")
        .agg(
            F.count("*").alias("kept_records"),
            F.sum(F.octet_length("payload")).alias("kept_bytes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("arrival_ts").alias("oldest_arrival"),
        )
    )
