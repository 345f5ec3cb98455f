"""Sharded, append-only Parquet log, partitioned by arrival time.

    <log>/period=<epoch second>/slice=<id>/stream_name=<name>/shard=<number>/part-*.parquet

A slice holds the records that one append writes to one period, across all shards. Each slice is
published atomically, and both publication and file modification times follow period order. A
consumer that reads all new files therefore sees the log in arrival order, and a rate-limited
consumer sees records out of order by at most one period.
"""

import time
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.functions.sharding import shard_for_key
from clickloom.functions.times import EPOCH, as_utc, floor_time, micros
from clickloom.runtime import PARQUET_SETTINGS, materialize, sql_settings
from clickloom.sources.folders import Folder
from clickloom.sources.partitioning import (
    UNSAFE_VALUE_MARKER,
    decode_partition_values,
    encode_partition_values,
    get_storage_schema,
)
from clickloom.sources.tables import create_empty_df
from clickloom.sources.versioned import Batch

PARTITION_SCHEMA = "period BIGINT, slice STRING, stream_name STRING, shard INT"
# Covers both record formats: raw payloads and typed ad events.
_COMBINED_RECORD_SCHEMA = f"{schemas.SOURCED_AD_EVENT}, stream_name STRING, shard INT, partition_key STRING, payload STRING"
_SHARD_KEY = ("stream_name", "shard")
_PERIOD_FILE = "_period_seconds"


class RecordsExpiredError(LookupError):
    """Raised when a replay starts before the log's retention cutoff."""


def read_log_period(spark: SparkSession, path: str) -> timedelta | None:
    """Return the period length of the log at `path`, or None if no log exists there."""
    folder = Folder(spark, path)
    return (
        timedelta(seconds=int(folder.read_text(_PERIOD_FILE)))
        if folder.is_file(_PERIOD_FILE)
        else None
    )


class ShardedLog:
    """The log at `path`, created if it is missing and `period` is given. An existing log keeps its stored period."""

    def __init__(self, spark: SparkSession, path: str, period: timedelta | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._own_folders: set[str] = set()
        if read_log_period(spark, path) is None:
            if period is None:
                raise FileNotFoundError(f"There is no log at {path}.")
            self._folder.create_text(
                _PERIOD_FILE, str(max(int(period.total_seconds()), 1))
            )
        self.period = read_log_period(spark, path)

    def append(
        self,
        records: DataFrame,
        order: Sequence[str] = ("seq",),
        batch: Batch | None = None,
    ) -> None:
        """Append records to their `stream_name` and `shard`, raising if the write fails.

        Within a slice, each shard is sorted by `order` within and across files. Each task writes one
        contiguous range, so neither the shard count nor a hot key limits throughput. Retrying a
        `batch` is idempotent: only its unpublished slices are added.
        """
        batch_marker = batch and f"_batches/{batch.writer}/{batch.number}"
        if batch_marker and self._folder.is_file(batch_marker):
            self._publish(self._folder.read_text(batch_marker))
            return
        slice_id = f"s{uuid.uuid4().hex}"
        with_period_df = records.withColumn(
            "period", F.unix_seconds(floor_time("arrival_ts", self.period))
        )
        self._write(
            with_period_df, f"_staging/{slice_id}", ("period", *_SHARD_KEY), order
        )
        if batch_marker:
            self._folder.create_text(batch_marker, slice_id)
        self._own_folders.update(self._publish(slice_id))
        self._folder.remove(f"_staging/{slice_id}")

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        schema: str = schemas.LOG_RECORD,
    ) -> DataFrame:
        """Read the retained records that arrived in [start, end), pruning other periods before listing files.

        Raises `RecordsExpiredError` if `start` is before the retention cutoff.
        """
        retained_from = self.retained_from()
        if start and retained_from and start < retained_from:
            raise RecordsExpiredError(
                f"The records that arrived before {retained_from.isoformat()} are gone."
            )
        periods = [
            name
            for name in self._retained_periods(retained_from)
            if (not start or start < _parse_period_start(name) + self.period)
            and (not end or _parse_period_start(name) < end)
        ]
        records = self._read("", periods, f"{{{','.join(periods)}}}/*", schema)
        if retained_from and (not start or start < retained_from + self.period):
            remainder_dir = self._remainder()
            records = records.unionByName(
                self._read(remainder_dir, [remainder_dir], remainder_dir, schema)
            )
        records = records.filter(F.col("arrival_ts") >= start) if start else records
        return records.filter(F.col("arrival_ts") < end) if end else records

    def retained_from(self) -> datetime | None:
        """Return the retention cutoff as an arrival time, or None if the log has never been trimmed."""
        trim_marker = self._folder.last("_trims/*.mark")
        return trim_marker and EPOCH + timedelta(
            microseconds=int(trim_marker.removeprefix("_trims/").removesuffix(".mark"))
        )

    def trim(self, cutoff: datetime) -> DataFrame:
        """Drop records that arrived before `cutoff` and return the `expired` count per stream and shard.

        Only the period containing the cutoff is rewritten. Its remaining records are stored outside
        the folders that consumers monitor, to avoid duplicate delivery. A marker file commits the
        trim atomically. Dropped folders are then deleted only if this instance wrote them.
        """
        cutoff = as_utc(cutoff)
        expired_counts = materialize(
            self.read(end=cutoff)
            .groupBy(*_SHARD_KEY)
            .agg(F.count("*").alias("expired"))
        )
        if cutoff > (self.retained_from() or EPOCH):
            remainder_dir = f"_remainders/{uuid.uuid4().hex}"
            period_end = cutoff + (EPOCH - cutoff) % self.period
            self._write(
                self.read(cutoff, period_end, _COMBINED_RECORD_SCHEMA),
                remainder_dir,
                _SHARD_KEY,
                ["seq"],
            )
            self._own_folders.add(remainder_dir)
            self._folder.create_text(
                f"_trims/{micros(cutoff - EPOCH):020d}.mark", remainder_dir
            )
            for name in self._own_folders.intersection(self._dropped_folders()):
                self._folder.remove(name)
        return expired_counts

    def unused_folders(self) -> list[str]:
        """List the folders dropped by trims. Folders from earlier runs are left for their owner to delete."""
        return [f"{self._folder.path}/{name}" for name in self._dropped_folders()]

    def _publish(self, slice_id: str) -> list[str]:
        """Move the data staged under `slice_id` into the log, oldest period first, and return the new slice paths."""
        slices = []
        mtime_ms = 0
        retained_from = self.retained_from()
        for staged_dir in sorted(
            self._folder.glob(f"_staging/{slice_id}/period=*"), key=_parse_period_start
        ):
            if retained_from and _parse_period_start(staged_dir) < retained_from:
                raise ValueError(
                    f"The period from {_parse_period_start(staged_dir)} has been trimmed and takes no more records."
                )
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            self._folder.set_modified(f"{staged_dir}/*/*/part-*", mtime_ms)
            slices.append(f"{staged_dir.rpartition('/')[2]}/slice={slice_id}")
            self._folder.move(staged_dir, slices[-1])
        return slices

    def _dropped_folders(self) -> list[str]:
        retained_from = self.retained_from()
        if not retained_from:
            return []
        expired_periods = [
            name
            for name in self._folder.glob("period=*")
            if _parse_period_start(name) < retained_from
        ]
        stale_remainders = set(self._folder.glob("_remainders/*")) - {self._remainder()}
        return [
            *(
                name
                for period in expired_periods
                for name in self._folder.glob(f"{period}/slice=*")
            ),
            *sorted(stale_remainders),
        ]

    def _retained_periods(self, retained_from: datetime | None) -> list[str]:
        return [
            name
            for name in self._folder.glob("period=*")
            if not retained_from or _parse_period_start(name) >= retained_from
        ]

    def _remainder(self) -> str:
        return self._folder.read_text(self._folder.last("_trims/*.mark"))

    def _read(
        self, base_path: str, folders: list[str], slice_glob: str, schema: str
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        root = self._folder.path
        struct_type = StructType.fromDDL(schema)
        encoded_cols = (
            ["stream_name"]
            if self._folder.glob(f"{slice_glob}/stream_name={UNSAFE_VALUE_MARKER}")
            else []
        )
        reader = self.spark.read.schema(
            get_storage_schema(struct_type, encoded_cols)
        ).option("basePath", f"{root}/{base_path}")
        return decode_partition_values(
            reader.parquet(*(f"{root}/{name}" for name in folders)), encoded_cols
        ).to(struct_type)

    def _write(
        self,
        records: DataFrame,
        relative_path: str,
        partition_cols: Sequence[str],
        order: Sequence[str],
    ) -> None:
        encoded_df = encode_partition_values(records, ["stream_name"])
        sorted_df = encoded_df.repartitionByRange(
            *partition_cols, *order
        ).sortWithinPartitions(*partition_cols, *order)
        with sql_settings(records.sparkSession, PARQUET_SETTINGS):
            sorted_df.write.partitionBy(*partition_cols).parquet(
                f"{self._folder.path}/{relative_path}"
            )


def with_shard(records: DataFrame, shard_count: int) -> DataFrame:
    """Add a `shard` column derived from each record's `partition_key`."""
    if shard_count < 1:
        raise ValueError(f"A log needs at least one shard, not {shard_count}.")
    return records.withColumn(
        "shard", shard_for_key(F.col("partition_key"), shard_count)
    )


def _parse_period_start(folder: str) -> datetime:
    return EPOCH + timedelta(seconds=int(folder.rpartition("period=")[2]))
