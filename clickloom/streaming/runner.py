"""Run Structured Streaming queries over a log, with watermarks driven by arrival time.

Device timestamps cannot drive a watermark: one future-dated event would make all others look late.
The watermark instead tracks the log clock, the maximum `arrival_ts` seen so far. An event is included
if it arrives within the allowed lateness, so no included event can be older than that clock minus
the lateness. Inclusion thus depends only on the event, and micro-batch boundaries never affect results.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickloom.functions.times import EPOCH, MINUTE, as_utc, interval, micros
from clickloom.runtime import PARQUET_SETTINGS, cached, sql_settings
from clickloom.sources.folders import Folder, escape_glob
from clickloom.sources.log import PARTITION_SCHEMA, read_log_period
from clickloom.sources.versioned import Batch

EARLIEST = "earliest"
LATEST = "latest"
# The end-of-log heartbeat timestamp (epoch microseconds) and the maximum state timeout (epoch milliseconds).
END_OF_LOG = 2**62
LAST_TIMER = 2**51

# A sharded log, a growing directory of Parquet files, a single file, or a caller-provided streaming DataFrame.
Source = str | DataFrame
BatchHandler = Callable[[DataFrame, Batch], None]

_POLL_SECONDS = 1
_MILLISECOND = timedelta(milliseconds=1)
_OUT_OF_ORDER_FILE = "out_of_order"
_STATE_GROUPS_FILE = "state_groups"
_STATE_PARTITIONS_FILE = "state_partitions"
_RECORDS_PER_GROUP = 4_096
_LEAST_GROUPS = 256
_RECORDS_PER_PARTITION = 500_000
# Session windows make each task sort its entire input, and rows are many times larger in memory than in Parquet.
_SMALL_SCANS = {"spark.sql.files.maxPartitionBytes": "16m"}
# Each state partition has its own off-heap write buffers.
_SMALL_BUFFERS = {"spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"}
_STREAM_SETTINGS = {
    **PARQUET_SETTINGS,
    # Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A query has several state stores per partition, and each would preallocate megabytes of disk even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge events into sessions before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}


class OutOfOrder(RuntimeError):
    """Raised when records arrive behind the watermark and may be missing from the results."""


@dataclass(frozen=True)
class Pace:
    """Trigger, watermark and state settings for a streaming job.

    Attributes:
        interval: Keep running and poll for new records at this interval. By default a job processes
            all available records and returns.
        files_per_batch: Maximum number of files per micro-batch, oldest first.
        disorder: How far arrival times may go backwards between micro-batches. When a sharded log is
            read with `files_per_batch`, its period is added to this tolerance.
        accept_stragglers: Continue instead of failing when records exceed the `disorder` tolerance.
            Those records may be dropped.
        wall_clock: Close windows by wall-clock time while the log is idle.
        drain: Treat the log as complete and close all windows at its end. The job cannot process
            further records afterwards.
        state_groups: Number of hash buckets for keyed state, or 0 for one state entry per key.
            Bucketing speeds up large batches, but makes small batches rewrite unrelated keys.
            Derived from the backlog by default, and fixed permanently on the job's first run.
    """

    interval: timedelta | None = None
    files_per_batch: int | None = None
    disorder: timedelta = MINUTE
    accept_stragglers: bool = False
    wall_clock: bool = False
    drain: bool = False
    state_groups: int | None = None


class Query(NamedTuple):
    """A streaming query that `run_queries` can start."""

    consumer: "Consumer"
    writer: DataStreamWriter


class Consumer:
    """Reads one query's `records` from a source with the declared `schema`, and manages its checkpoint.

    `upstream` lists the consumers whose records another query writes to this source.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        schema: str,
        checkpoint_dir: str,
        pace: Pace,
        clock: str = "arrival_ts",
        upstream: Sequence["Consumer"] = (),
    ):
        self.spark = spark
        self._upstream = upstream
        self._checkpoint = Folder(spark, checkpoint_dir)
        self._clock = clock
        self._watermarks = 0
        self._watched_until: str | None = None
        self._files: str | None = None
        self._takes_all_at_once = isinstance(source, str) and not pace.files_per_batch

        fields = StructType.fromDDL(schema)
        period = read_log_period(spark, source) if isinstance(source, str) else None
        self.pace = (
            replace(pace, disorder=pace.disorder + period)
            if period and pace.files_per_batch
            else pace
        )
        self.records = (
            self._open(source, fields, bool(period))
            if isinstance(source, str)
            else source
        ).to(fields)

    def subscribe(self, stream_name: str, start: str | datetime) -> DataFrame:
        """Return one stream's records from a starting position: `EARLIEST`, `LATEST` or an arrival time.

        The first run saves the position in the checkpoint and later runs reuse it, so records that
        arrive while the consumer is stopped are not skipped. Naive datetimes are treated as UTC.
        """
        if not self._checkpoint.is_file("start"):
            start = datetime.now(timezone.utc) if start == LATEST else start
            self._checkpoint.create_text(
                "start", EARLIEST if start == EARLIEST else as_utc(start).isoformat()
            )
        saved_start = self._checkpoint.read_text("start")
        records = self.records.filter(F.col("stream_name") == stream_name)
        return (
            records
            if saved_start == EARLIEST
            else records.filter(
                F.col("arrival_ts") >= datetime.fromisoformat(saved_start)
            )
        )

    def watermarked(
        self,
        rows: DataFrame,
        time_column: str,
        lateness: timedelta = timedelta(0),
        where: Column | None = None,
    ) -> DataFrame:
        """Apply the log's watermark to `rows`, whose `time_column` trails the log clock by at most `lateness`.

        `rows` must be derived from `records`. The watermark tracks the clock column of all records
        and the heartbeats, so a row's own event time cannot advance it. If `where` is given, `rows`
        must still contain every record and the clock column, and a single scan provides both.
        Otherwise `rows` may be pre-filtered, and the clock column is read in a separate scan.
        """
        self._watermarks += 1
        heartbeats = self.spark.readStream.text(
            f"{escape_glob(self._checkpoint.path)}/heartbeats/*.beat"
        )
        clock_df = heartbeats.select(
            F.timestamp_micros(F.col("value").cast("long")).alias("_clock")
        )
        if where is None:
            rows = rows.withColumn("_is_row", F.lit(True))
            clock_df = clock_df.union(self.records.select(self._clock))
        else:
            rows = rows.withColumns({"_is_row": where, "_clock": F.col(self._clock)})
        delay = interval(lateness + self.pace.disorder + _MILLISECOND)
        watermarked_df = rows.unionByName(
            clock_df, allowMissingColumns=True
        ).withWatermark("_clock", delay)
        # Block predicate pushdown below the watermark: this filter references its column, and `observe` stops later ones.
        filtered_df = watermarked_df.filter(
            F.col("_is_row") | (F.unix_micros("_clock") > END_OF_LOG)
        ).drop("_is_row", "_clock")
        # Spark applies the watermark to whichever column carries its metadata.
        filtered_df = filtered_df.withMetadata(
            time_column, watermarked_df.schema["_clock"].metadata
        )
        return filtered_df.observe(
            f"order_{self._watermarks}",
            F.min(F.unix_micros(time_column)).alias("oldest"),
        )

    def backlog(self) -> int:
        """Return the number of records a first run would read, or 0 (unknown) for a caller-provided stream."""
        source_count = (
            self.spark.read.schema(f"{self._clock} TIMESTAMP")
            .parquet(self._files)
            .count()
            if self._files
            else 0
        )
        return source_count or sum(consumer.backlog() for consumer in self._upstream)

    def scan_tasks(self) -> int:
        """Return the number of tasks in a full scan of the source, or 0 (unknown) for a caller-provided stream."""
        reader = self.spark.read.schema(f"{self._clock} TIMESTAMP")
        return reader.parquet(self._files).rdd.getNumPartitions() if self._files else 0

    def state_groups(self) -> int:
        """Resolve `Pace.state_groups` and persist it in the checkpoint so that keys never change bucket."""
        if not self._checkpoint.is_file(_STATE_GROUPS_FILE):
            num_buckets = 0 if self._has_begun() else self.pace.state_groups
            if num_buckets is None:
                backlog = self.backlog()
                num_partitions = int(
                    self.spark.conf.get("spark.sql.shuffle.partitions")
                )
                num_buckets = (
                    max(backlog // _RECORDS_PER_GROUP, num_partitions, _LEAST_GROUPS)
                    if backlog > _LEAST_GROUPS
                    else 0
                )
            self._checkpoint.create_text(_STATE_GROUPS_FILE, str(num_buckets))
        return int(self._checkpoint.read_text(_STATE_GROUPS_FILE))

    def appending(self, rows: DataFrame, output_dir: str) -> Query:
        """Build a query that appends `rows` to a Parquet table with exactly-once semantics."""
        return Query(
            self, rows.writeStream.format("parquet").option("path", output_dir)
        )

    def handling(
        self,
        rows: DataFrame,
        handler: BatchHandler,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        cache: bool = True,
    ) -> Query:
        """Build a query that calls `handler` on each micro-batch of stateless `rows`, after applying `transform`.

        After a failure, Spark replays the same rows as the same `Batch`, and tables that have already
        committed it skip the write. `cache` is unnecessary if `handler` reads its input only once.
        """

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            transformed_df = transform(batch_df) if transform else batch_df
            with cached(transformed_df) if cache else nullcontext():
                handler(transformed_df, batch)

        return self._for_each_batch(rows, "append", process_batch)

    def updating(
        self, rows: DataFrame, handler: BatchHandler, output_mode: str = "update"
    ) -> Query:
        """Like `handling`, but for stateful `rows` such as aggregates: `handler` receives each micro-batch's updates."""

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            # State is only saved when the rows are evaluated, so force that even if the table already has this batch.
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, batch)

        return self._for_each_batch(rows, output_mode, process_batch)

    def _open(self, path: str, fields: StructType, is_log: bool) -> DataFrame:
        # Partition columns come last, even if the log is still empty.
        partition_schema = (
            StructType.fromDDL(PARTITION_SCHEMA) if is_log else StructType()
        )
        data_fields = [
            field for field in fields if field.name not in partition_schema.names
        ]
        reader = self.spark.readStream.schema(
            StructType([*data_fields, *partition_schema])
        )
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        if Folder(self.spark, path).is_file():
            # The file source requires a directory or a glob, so express the file path as a glob.
            parent, separator, name = escape_glob(path).rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        self._files = path
        return reader.parquet(path)

    def _has_begun(self) -> bool:
        return self._checkpoint.last("stream/offsets/[0-9]*") is not None

    def _for_each_batch(
        self, rows: DataFrame, output_mode: str, handler: BatchHandler
    ) -> Query:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The stream's session may have AQE disabled, but the batch operations need it to handle skew.
            with sql_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(
                    batch_df,
                    Batch(
                        self.spark.sparkContext.getLocalProperty(
                            "sql.streaming.queryId"
                        ),
                        batch_id,
                    ),
                )

        return Query(
            self, rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        self._raise_if_out_of_order()
        trigger = (
            {"processingTime": interval(self.pace.interval)}
            if self.pace.interval
            else {"availableNow": True}
        )
        with sql_settings(self.spark, _STREAM_SETTINGS | self._state_settings()):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self._checkpoint.path}/stream"
            )

    def _state_settings(self) -> dict[str, str]:
        """Size the state partition count for the backlog, since Spark cannot change it after the first batch."""
        if (
            self._watermarks
            and not self._has_begun()
            and not self._checkpoint.is_file(_STATE_PARTITIONS_FILE)
        ):
            required_partitions = math.ceil(self.backlog() / _RECORDS_PER_PARTITION)
            if required_partitions > int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            ):
                self._checkpoint.create_text(
                    _STATE_PARTITIONS_FILE, str(required_partitions)
                )
        if not self._checkpoint.is_file(_STATE_PARTITIONS_FILE):
            return {}
        return {
            "spark.sql.shuffle.partitions": self._checkpoint.read_text(
                _STATE_PARTITIONS_FILE
            ),
            **_SMALL_BUFFERS,
        }

    def _close_windows(self, until: datetime) -> bool:
        """Write a heartbeat if `pace` requires one, given a log complete up to `until`. Return True if it is new."""
        heartbeat_us = (
            END_OF_LOG
            if self.pace.drain and not self.pace.interval
            else micros(until - EPOCH)
        )
        heartbeat_file = f"heartbeats/{heartbeat_us}.beat"
        if (
            not self._watermarks
            or not (heartbeat_us == END_OF_LOG or self.pace.wall_clock)
            or self._checkpoint.is_file(heartbeat_file)
        ):
            return False
        self._checkpoint.create_text(heartbeat_file, str(heartbeat_us))
        return True

    def _watch(self, query: StreamingQuery) -> None:
        """Fail if a micro-batch had a row behind its watermark, and send a heartbeat if the log is idle."""
        last_progress = query.lastProgress if self._watermarks else None
        if last_progress is None or last_progress.timestamp == self._watched_until:
            return
        self._watched_until = last_progress.timestamp
        for progress in query.recentProgress:
            if (
                message := _get_out_of_order_message(progress)
            ) and not self._checkpoint.is_file(_OUT_OF_ORDER_FILE):
                self._checkpoint.create_text(_OUT_OF_ORDER_FILE, message)
                self._raise_if_out_of_order()
        if self.pace.interval and "addBatch" not in last_progress.durationMs:
            self._close_windows(as_utc(last_progress.timestamp))

    def _raise_if_out_of_order(self) -> None:
        if not self.pace.accept_stragglers and self._checkpoint.is_file(
            _OUT_OF_ORDER_FILE
        ):
            hint = "Start afresh with a greater `disorder`, or go on with `accept_stragglers`."
            raise OutOfOrder(f"{self._checkpoint.read_text(_OUT_OF_ORDER_FILE)} {hint}")


def run_queries(*stages: Query | Sequence[Query]) -> None:
    """Run the stages in order, each until it has processed all available input. Raises if a query fails.

    If any query has a trigger interval, all queries run concurrently until one fails or is stopped.
    """
    stages = [[stage] if isinstance(stage, Query) else stage for stage in stages]
    if any(query.consumer.pace.interval for stage in stages for query in stage):
        _run_queries_concurrently([query for stage in stages for query in stage])
        return
    start_time = datetime.now(timezone.utc)
    for stage in stages:
        # A heartbeat may share a micro-batch with all remaining records, but must not be processed before any of them.
        for consumer, _ in stage:
            if consumer._takes_all_at_once:
                consumer._close_windows(start_time)
        _run_queries_concurrently(stage)
        _run_queries_concurrently(
            [query for query in stage if query.consumer._close_windows(start_time)]
        )


def run_to_table(consumer: Consumer, rows: DataFrame, output_dir: str) -> DataFrame:
    """Append `rows` to a Parquet table, and return the table."""
    run_queries(consumer.appending(rows, output_dir))
    return consumer.spark.read.schema(rows.schema.toNullable().toDDL()).parquet(
        output_dir
    )


def _run_queries_concurrently(queries: Sequence[Query]) -> None:
    with ExitStack() as stack:
        active_queries = []
        for consumer, writer in queries:
            if consumer._watermarks:
                # Each batch's scan is planned by the caller's session, not by the stream's cloned session.
                stack.enter_context(sql_settings(consumer.spark, _SMALL_SCANS))
            active_queries.append((consumer, query := consumer._start(writer)))
            stack.callback(query.stop)
        while active_queries:
            consumer, query = active_queries.pop(0)
            terminated = query.awaitTermination(_POLL_SECONDS)
            consumer._watch(query)
            if not terminated:
                active_queries.append((consumer, query))
            elif consumer.pace.interval:
                return


def _get_out_of_order_message(progress) -> str | None:
    observed_times = (
        row[0]
        for name, row in progress.observedMetrics.items()
        if name.startswith("order_")
    )
    oldest_us = min(
        (time_us for time_us in observed_times if time_us is not None), default=None
    )
    if oldest_us is None:
        return None
    watermark = progress.eventTime["watermark"]
    if watermark.startswith("+"):
        return "The log has gone on after it was drained."
    lag_us = micros(as_utc(watermark) - EPOCH) - oldest_us
    excess = timedelta(microseconds=lag_us) + _MILLISECOND if lag_us >= 0 else None
    return excess and f"The log is out of arrival order by {excess} more than allowed."
