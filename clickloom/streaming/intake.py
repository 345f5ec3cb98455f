"""Streaming ingestion jobs: publishing, consuming, archiving, retry deduplication and rate limit monitoring."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.domain import DEFAULT_SHARDS, DEFAULT_STREAM, EVENT_DEDUP_KEY, LOG_PERIOD
from clickloom.functions.times import HOUR, MINUTE, interval, utc_date
from clickloom.jobs.publishing import PublishResult, key_by_campaign
from clickloom.operators.decoding import accepted, decode_ad_records, rejected
from clickloom.operators.joins import with_tenant_setting
from clickloom.sources.archive import DAY_PARTITION_COLUMNS, Archive
from clickloom.sources.avro import decode_avro_records
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.log import ShardedLog
from clickloom.sources.versioned import Batch, VersionedTable
from clickloom.streaming.runner import (
    LATEST,
    Consumer,
    Pace,
    Query,
    Source,
    run_queries,
    run_to_table,
)

JSON, AVRO = "json", "avro"


def consume_stream(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    stream_name: str = DEFAULT_STREAM,
    start: str | datetime = LATEST,
    pace: Pace = Pace(),
) -> DataFrame:
    """Consume a stream from a starting position and return consumption statistics per shard and day."""
    key_columns = ["shard", "arrival_date"]
    consumer = Consumer(spark, log, schemas.LOG_RECORD, checkpoint_dir, pace)
    shard_stats = (
        consumer.subscribe(stream_name, start)
        .withColumn("arrival_date", utc_date("arrival_ts"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("record_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        )
    )
    table = VersionedTable(spark, output_dir, shard_stats.schema)
    run_queries(
        consumer.updating(
            shard_stats,
            lambda batch_df, batch: table.upsert(batch_df, key_columns, batch),
        )
    )
    return table.read()


def archive_ad_log(
    spark: SparkSession,
    log: Source,
    archive_dir: str,
    checkpoint_dir: str,
    levels: Sequence[str] = DAY_PARTITION_COLUMNS,
    table_name: str = "archived_ad_events",
    pace: Pace = Pace(),
) -> DataFrame:
    """Archive all valid ad events, including late ones, and return the archive registered as SQL table `table_name`.

    Invalid payloads are written to the `<archive>/quarantine` table with their rejection reason.
    """
    archive = Archive(spark, archive_dir, levels)
    quarantine = VersionedTable(
        spark, f"{archive_dir}/quarantine", schemas.QUARANTINED_RECORD
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine.append(rejected(batch_df), batch)
        archive.append(accepted(batch_df), batch)

    consumer = Consumer(spark, log, schemas.AD_RECORD, checkpoint_dir, pace)
    run_queries(consumer.handling(consumer.records, write_batch, decode_ad_records))
    return archive.register(table_name)


def take_in_ad_events(
    spark: SparkSession,
    json_records: Source,
    avro_records: Source,
    writer_schemas: DataFrame,
    log_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    shard_count: int = DEFAULT_SHARDS,
    period: timedelta = LOG_PERIOD,
    pace: Pace = Pace(),
) -> PublishResult:
    """Ingest JSON and Avro ad events through a sharded log into one archive, using the same validation rules.

    Returns the archive and the `<archive>/quarantine` table, which stores each rejected record with
    its `source_format`, original payload and rejection reason.
    """
    pipeline = IngestionPipeline(
        spark, log_dir, archive_dir, checkpoint_dir, period, pace
    )
    run_queries(
        pipeline.publishing(json_records, avro_records, writer_schemas, shard_count),
        pipeline.archiving(),
    )
    return PublishResult(pipeline.archive.read(), pipeline.quarantine.read())


class IngestionPipeline:
    """A sharded log of valid, typed ad events, and the queries that populate and archive it.

    Payloads are decoded once, at ingestion. Downstream jobs read the log through `consumer`.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_dir: str,
        archive_dir: str,
        checkpoint_dir: str,
        period: timedelta,
        pace: Pace,
    ):
        self.archive = Archive(spark, archive_dir, events=schemas.SOURCED_AD_EVENT)
        self.quarantine = VersionedTable(
            spark, f"{archive_dir}/quarantine", schemas.QUARANTINED_AD_RECORD
        )
        self._log = ShardedLog(spark, log_dir, period)
        self._spark = spark
        self._log_dir = log_dir
        self._checkpoint_dir = checkpoint_dir
        self._pace = pace
        self._producers: list[Consumer] = []

    def consumer(self, name: str) -> Consumer:
        """Create a log consumer with checkpoint `name`. Its backlog estimate falls back to the `publishing` sources."""
        checkpoint_dir = f"{self._checkpoint_dir}/{name}"
        schema = schemas.SOURCED_AD_EVENT
        return Consumer(
            self._spark,
            self._log_dir,
            schema,
            checkpoint_dir,
            self._pace,
            upstream=self._producers,
        )

    def publishing(
        self,
        json_records: Source,
        avro_records: Source | None,
        writer_schemas: DataFrame | None,
        shard_count: int,
    ) -> Query:
        """Build the query that routes each record to either the log or the quarantine table.

        It reads all available input in one micro-batch, regardless of file order, and the log sorts
        the records by arrival.

        A micro-batch can only be scanned in full, so splitting it by format scans both sources twice.
        Sources that saturate all cores are therefore decoded before the union. Otherwise decoding is
        done per batch: smaller sources need the batch distributed across cores, and a long-running
        job needs to reload the writer schemas for each batch.
        """
        checkpoint_dir = f"{self._checkpoint_dir}/log"
        pace = replace(self._pace, files_per_batch=None)
        json_consumer = Consumer(
            self._spark, json_records, schemas.AD_RECORD, checkpoint_dir, pace
        )
        self._producers = [json_consumer]
        records = json_df = json_consumer.records.withColumn(
            "source_format", F.lit(JSON)
        )
        if avro_records is not None:
            avro_consumer = Consumer(
                self._spark, avro_records, schemas.AVRO_RECORD, checkpoint_dir, pace
            )
            self._producers.append(avro_consumer)
            avro_df = avro_consumer.records.withColumnRenamed(
                "payload", "avro_payload"
            ).withColumn("source_format", F.lit(AVRO))
            records = records.unionByName(avro_df, allowMissingColumns=True)

        def decode(json_df: DataFrame, avro_df: DataFrame) -> DataFrame:
            decoded_json = decode_ad_records(json_df)
            if avro_records is None:
                return decoded_json
            decoded_avro = decode_avro_records(avro_df, writer_schemas, "avro_payload")
            return decoded_json.unionByName(decoded_avro, allowMissingColumns=True)

        def decode_batch(batch_df: DataFrame) -> DataFrame:
            return decode(
                *(
                    batch_df.filter(F.col("source_format") == source_format)
                    for source_format in (JSON, AVRO)
                )
            )

        def publish_batch(decoded_df: DataFrame, batch: Batch) -> None:
            self.quarantine.append(rejected(decoded_df), batch)
            events = accepted(decoded_df).to(
                StructType.fromDDL(schemas.SOURCED_AD_EVENT)
            )
            self._log.append(
                key_by_campaign(events, shard_count), ("arrival_ts", "seq"), batch
            )

        if avro_records is not None and not pace.interval and self._feeds_fill_cores():
            return json_consumer.handling(decode(json_df, avro_df), publish_batch)
        return json_consumer.handling(records, publish_batch, decode_batch)

    def archiving(self) -> Query:
        """Build the query that archives all events in the log, including late ones."""
        consumer = self.consumer("archive")
        return consumer.handling(consumer.records, self.archive.append, cache=False)

    def _feeds_fill_cores(self) -> bool:
        return (
            sum(source.scan_tasks() for source in self._producers)
            >= self._spark.sparkContext.defaultParallelism
        )


def drop_retries(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    horizon: timedelta = HOUR,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append ad events to a table, dropping duplicates that arrive within `horizon` of the previous occurrence.

    Unlike with `dropDuplicatesWithinWatermark`, every occurrence resets the horizon, whether it is
    kept or dropped. Duplicates are therefore grouped in a session window, whose first event is
    appended once `horizon` has elapsed since its last. Returns the table.
    """
    consumer = Consumer(spark, log, schemas.AD_EVENT, checkpoint_dir, pace)
    value_struct = F.struct(*consumer.records.drop(*EVENT_DEDUP_KEY).columns)
    deduped_df = (
        consumer.watermarked(consumer.records, "arrival_ts")
        .groupBy(*EVENT_DEDUP_KEY, F.session_window("arrival_ts", interval(horizon)))
        .agg(F.min_by(value_struct, F.struct("arrival_ts", "seq")).alias("first"))
    )
    return run_to_table(
        consumer,
        deduped_df.select(*EVENT_DEDUP_KEY, "first.*").select(consumer.records.columns),
        output_dir,
    )


def watch_tenant_limits(
    spark: SparkSession,
    log: Source,
    settings: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert one alert per tenant and minute in which arrivals exceed `events_per_minute`, and return the alerts.

    An alert is raised in the batch that crosses the limit and is updated until its minute ends.
    """
    key_schema = "tenant_id STRING, minute_start TIMESTAMP, month DATE"
    table = KeyedTable(
        spark,
        output_dir,
        key_schema,
        "event_count BIGINT, events_per_minute INT, excess BIGINT",
        ["month"],
    )

    def upsert_alerts(counts: DataFrame, batch: Batch) -> None:
        counts_with_limits = with_tenant_setting(
            counts, settings, "events_per_minute", None
        )
        alerts = counts_with_limits.withColumn(
            "excess", F.col("event_count") - F.col("events_per_minute")
        ).filter("excess > 0")
        table.upsert(
            alerts.withColumn("month", F.trunc(utc_date("minute_start"), "month")),
            batch,
        )

    consumer = Consumer(spark, log, schemas.AD_EVENT, checkpoint_dir, pace)
    minute_counts = (
        consumer.watermarked(
            consumer.records.select("tenant_id", "arrival_ts"), "arrival_ts"
        )
        .groupBy("tenant_id", F.window("arrival_ts", interval(MINUTE)))
        .agg(F.count("*").alias("event_count"))
        .select("tenant_id", F.col("window.start").alias("minute_start"), "event_count")
    )
    run_queries(consumer.updating(minute_counts, upsert_alerts))
    return table.read().drop("month")
