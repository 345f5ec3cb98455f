"""Event log health reports: load, event ordering and producer data quality."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ALLOWED_LATENESS,
    CAMPAIGN_KEY,
    EVENT_DEDUP_KEY,
)
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.functions.payloads import infer_json_field_types
from clickloom.functions.sharding import shard_for_key
from clickloom.functions.sketches import approx_quantiles
from clickloom.functions.times import HOUR, floor_time, to_millis, utc_date, utc_week
from clickloom.operators.ordering import SlicedOrder
from clickloom.runtime import spread


def replay_stream(
    log: DataFrame, stream_name: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a stream's records that arrived in [start, end), numbered sequentially within each shard."""
    arrival_ts = F.col("arrival_ts")
    records = log.filter(
        (F.col("stream_name") == stream_name)
        & (arrival_ts >= start)
        & (arrival_ts < end)
    )
    records = records.select("seq", "shard", "arrival_ts", "partition_key", "payload")
    return SlicedOrder.of(records, ["shard"], "seq").position(
        records, "replay_position"
    )


def find_late_events(
    events: DataFrame, delay: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find shopper events older than their shard's watermark (the maximum prior event time minus `delay`)."""
    event_times = events.filter(all_not_null("event_time")).select(
        "seq", "shard", "event_time"
    )
    order = SlicedOrder.of(event_times, ["shard"], "seq")
    return (
        order.running(event_times.distinct(), newest=(F.max, F.col("event_time")))
        .withColumn("watermark_ms", F.try_subtract("newest", F.lit(to_millis(delay))))
        .filter(F.col("event_time") < F.col("watermark_ms"))
        .withColumn("late_by_ms", F.try_subtract("watermark_ms", "event_time"))
        .drop("newest")
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile each producer's top-level JSON fields: types, record counts, and first and last seen times."""
    producer = F.coalesce("producer", F.lit("")).alias("producer")
    return (
        spread(records)
        .select(
            producer, "arrival_ts", F.inline(infer_json_field_types(F.col("payload")))
        )
        .groupBy("producer", "field_name", "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field_name").isin(*schemas.AD_PAYLOAD_FIELDS))
    )


def compute_hourly_throughput(log: DataFrame) -> DataFrame:
    """Compute hourly record, byte and distinct key counts per shard, with peak per-second throughput."""
    shard_hour_key = ["stream_name", "shard", "hour_start"]
    records = log.withColumn("hour_start", floor_time("arrival_ts", HOUR))
    key_counts = records.groupBy(*shard_hour_key).agg(
        F.count_distinct("partition_key").alias("key_count")
    )
    return (
        records.groupBy(*shard_hour_key, F.unix_seconds("arrival_ts"))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("payload")).alias("bytes"),
        )
        .groupBy(*shard_hour_key)
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("records").alias("peak_records"),
            F.max("bytes").alias("peak_bytes"),
        )
        .join(key_counts, shard_hour_key)
        .select(
            *shard_hour_key,
            "record_count",
            "payload_bytes",
            "key_count",
            "peak_records",
            "peak_bytes",
        )
    )


def estimate_shard_load(
    log: DataFrame, shard_counts: Sequence[int] = (3, 6, 12, 24)
) -> DataFrame:
    """Estimate per-shard load for each stream and shard count; a `load_ratio` of 1 is an even share."""
    shard_loads = (
        log.groupBy("stream_name", "partition_key")
        .agg(F.count("*").alias("records"))
        .withColumn("shard_count", F.explode(F.lit(list(shard_counts))))
        .groupBy(
            "stream_name",
            "shard_count",
            shard_for_key(F.col("partition_key"), F.col("shard_count")).alias("shard"),
        )
        .agg(
            F.struct(
                F.sum("records").alias("records"), F.count("*").alias("keys")
            ).alias("load")
        )
    )
    # Collect one small map per layout (at most `shard_count` entries) so empty shards can be zero-filled.
    layouts = shard_loads.groupBy("stream_name", "shard_count").agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("loads"),
        F.sum("load.records").alias("stream_records"),
    )
    load = F.try_element_at("loads", "shard")
    record_count = F.coalesce(load["records"], F.lit(0))
    return layouts.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shard_count") - 1))
    ).select(
        "stream_name",
        "shard_count",
        "shard",
        record_count.alias("record_count"),
        F.coalesce(load["keys"], F.lit(0)).alias("key_count"),
        (record_count * F.col("shard_count") / F.col("stream_records")).alias(
            "load_ratio"
        ),
    )


def find_hot_partition_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least `min_share` of their stream's records; keys below half that are excluded.

    Only one frequent-items sketch per stream is shuffled. Its count error is at most 3.5 / sketch size
    as a fraction of the stream, which the size used here keeps well below a quarter of `min_share`.
    """
    threshold = 0.75 * min_share
    max_hot_keys = int(1 / threshold) + 1
    sketch = F.call_function(
        "approx_top_k",
        F.col("partition_key"),
        F.lit(max_hot_keys),
        F.lit(int(100 / min_share)),
    )
    return (
        log.groupBy("stream_name")
        .agg(F.count("*").alias("stream_records"), sketch.alias("frequent"))
        .select(
            "stream_name",
            "stream_records",
            F.inline("frequent").alias("partition_key", "estimated_records"),
        )
        .filter(F.col("estimated_records") >= F.col("stream_records") * threshold)
        .select("stream_name", "partition_key", "stream_records", "estimated_records")
    )


def summarize_validation_results(validated: DataFrame) -> DataFrame:
    """Count ad events per tenant, arrival date and validation result, with each result's daily share."""
    counts = validated.groupBy(
        F.coalesce("tenant_id", F.lit("")).alias("tenant_id"),
        utc_date("arrival_ts").alias("arrival_date"),
        F.coalesce("reject_reason", F.lit("valid")).alias("verdict"),
    ).agg(F.count("*").alias("event_count"))
    day_total = F.sum("event_count").over(
        Window.partitionBy("tenant_id", "arrival_date")
    )
    return counts.withColumn("day_share", F.col("event_count") / day_total)


def compute_retry_inflation(events: DataFrame) -> DataFrame:
    """Measure how much duplicates from producer retries inflate each campaign's impression and click counts."""
    return (
        events.filter(
            is_event_type(AD_IMPRESSION, AD_CLICK) & all_not_null(*CAMPAIGN_KEY, "ts")
        )
        .groupBy(*EVENT_DEDUP_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy(*CAMPAIGN_KEY, "event_type")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("copies") > 1).alias("retried_events"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn("inflation", F.col("row_count") / F.col("event_count"))
    )


def estimate_arrival_lag(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Estimate quantiles of the lag between event time and arrival time, per tenant and arrival week."""
    lag_ms = F.unix_millis("arrival_ts") - F.unix_millis("ts")
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        events.filter(all_not_null("tenant_id", "ts"))
        .groupBy("tenant_id", utc_week("arrival_ts").alias("week_start"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag_ms > to_millis(lateness)).alias("late_count"),
            *approx_quantiles(lag_ms, quantiles),
        )
    )
