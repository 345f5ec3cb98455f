"""A Parquet table with atomic appends and partition overwrites.

Overwriting a plain Parquet partition is not atomic, because the partition is deleted first. Here
Spark always writes to a new folder, then commits a numbered JSON manifest listing the table's folders:

    <table>/data/write=<id>/<partition>=<value>/part-*.parquet
    <table>/versions/<number>.json

Readers never see a partial write, and a job that stops before committing leaves the table unchanged.
"""

import json
import time
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from clickloom.runtime import PARQUET_SETTINGS, sql_settings
from clickloom.sources.folders import Folder
from clickloom.sources.partitioning import (
    UNSAFE_VALUE_MARKER,
    decode_partition_values,
    encode_partition_values,
    get_storage_schema,
)
from clickloom.sources.tables import create_empty_df

# Partition column values as strings. An unpartitioned table has the single partition ().
Partition = tuple[str, ...]

# How long replaced files are retained for readers still using an earlier snapshot.
READER_GRACE_PERIOD = timedelta(hours=1)

_TIER_WRITES = 32

# Opening a file has a fixed cost regardless of row count, so spread even small writes across all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class Batch(NamedTuple):
    """Batch identifier for idempotent writes. A table skips numbers at or below the writer's last committed number."""

    writer: str
    number: int


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer changed the data being replaced. No data is lost; retry the job."""


class _Version(NamedTuple):
    number: int
    schema: dict
    partition_by: list[str]
    sort_by: list[str]
    folders: list[str]
    batches: dict[str, int]

    def file(self) -> str:
        return f"versions/{self.number:012d}.json"

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)

    def folders_of(self, partitions: Collection[Partition] | None) -> list[str]:
        return [
            name
            for name in self.folders
            if partitions is None or _parse_partition(name) in partitions
        ]


class VersionedTable:
    """A snapshot of the table at `path` taken when it is opened, plus the changes made through this instance.

    An existing table keeps the schema and layout it was created with. Partition columns must be
    non-null dates, integers or strings. Files within a partition are sorted by `sort_by`. Writes
    resolve columns by name: extra columns are dropped and missing columns are filled with nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._own_files: set[str] = set()
        self._retired_at: dict[str, float] = {}
        self._version = self._latest()
        if self._version is None:
            if schema is None:
                raise FileNotFoundError(f"There is no table at {path}.")
            struct_type = (
                StructType.fromDDL(schema)
                if isinstance(schema, str)
                else schema.toNullable()
            )
            self._version = _Version(
                0, struct_type.jsonValue(), list(partition_by), list(sort_by), [], {}
            )
        self.schema = StructType.fromJson(self._version.schema)
        self.partition_by = self._version.partition_by
        self._text_levels = [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the whole table or of the given partitions. Later writes do not affect the result."""
        return self._read(self._version.folders_of(partitions))

    def exists(self) -> bool:
        """Return whether any write has been committed, including an empty batch."""
        return self._version.number > 0

    def version(self) -> int:
        """Return the version number, which increases with every commit."""
        return self._version.number

    def partitions(self) -> set[Partition]:
        """Return the partitions that contain data files."""
        return set(map(_parse_partition, self._version.folders))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the table partitions that the rows of `df` belong to."""
        partitions_df = encode_partition_values(
            df.select(*self.partition_by).distinct(), self._text_levels
        )
        return set(
            map(
                tuple,
                partitions_df.selectExpr(
                    *(f"string({name})" for name in self.partition_by)
                ).collect(),
            )
        )

    def has(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        return self._version.has(batch)

    def last_number(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._version.batches.get(writer, -1)

    def scattered(self, max_writes: int) -> set[Partition]:
        """Return the partitions fragmented across more than `max_writes` writes."""
        write_counts = Counter(map(_parse_partition, self._version.folders))
        return {
            partition for partition, count in write_counts.items() if count > max_writes
        }

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, compacting a partition's full tier into one write of the next tier to limit the folder count."""
        self.replace(df, (), batch)
        write_counts = Counter(
            (_parse_tier(name), _parse_partition(name))
            for name in self._version.folders
        )
        if compaction_candidates := [
            name
            for name in self._version.folders
            if write_counts[_parse_tier(name), _parse_partition(name)] >= _TIER_WRITES
        ]:
            lowest_tier = min(map(_parse_tier, compaction_candidates))
            self._rewrite(
                [
                    name
                    for name in compaction_candidates
                    if _parse_tier(name) == lowest_tier
                ]
            )

    def replace(
        self,
        df: DataFrame | None,
        partitions: Collection[Partition] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically drop `partitions` (all partitions if None) and add the rows of `df`, if given."""
        if self.has(batch):
            return
        added_folders = [] if df is None else self._write(df)
        latest_version = self._latest() or self._version
        removed_folders = set(self._version.folders_of(partitions))
        if latest_version.has(batch) or removed_folders != set(
            latest_version.folders_of(partitions)
        ):
            raise ConcurrentModificationError(self._folder.path)
        batches = latest_version.batches | (
            {batch.writer: batch.number} if batch else {}
        )
        self._commit(
            latest_version._replace(batches=batches), removed_folders, added_folders
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Upsert rows by `keys`, which must be non-null. `df` is evaluated more than once."""
        affected_partitions = set() if self.has(batch) else self.partitions_of(df)
        if affected_partitions:
            unmatched_df = self.read(affected_partitions).join(
                df, list(keys), "left_anti"
            )
            self.replace(
                unmatched_df.unionByName(df.to(self.schema)), affected_partitions, batch
            )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Sequence[Column],
        batch: Batch | None,
    ) -> None:
        """Merge `df` into the stored rows by grouping on `keys` and applying `aggregates`. `df` is evaluated twice."""
        affected_partitions = set() if self.has(batch) else self.partitions_of(df)
        if affected_partitions:
            combined_df = self.read(affected_partitions).unionByName(
                df, allowMissingColumns=True
            )
            self.replace(
                combined_df.groupBy(*keys).agg(*aggregates), affected_partitions, batch
            )

    def compact(self, max_writes: int = 1) -> set[Partition]:
        """Compact and return the partitions fragmented across more than `max_writes` writes.

        A stream can safely append to these partitions during compaction.
        """
        if fragmented_partitions := self.scattered(max_writes):
            self._rewrite(self._version.folders_of(fragmented_partitions))
        return fragmented_partitions

    def purge(
        self,
        partitions: Collection[Partition] | None = None,
        grace: timedelta = timedelta(0),
    ) -> None:
        """Delete files that this instance wrote and then replaced at least `grace` ago, optionally only in `partitions`."""
        cutoff = time.monotonic() - grace.total_seconds()
        for name, replaced_at in list(self._retired_at.items()):
            if replaced_at <= cutoff and (
                partitions is None or _parse_partition(name) in partitions
            ):
                self._folder.remove(name)
                self._own_files.discard(name)
                del self._retired_at[name]

    def unused_folders(self) -> list[str]:
        """List the folders this version does not reference. Folders from earlier runs are left for their owner to delete."""
        referenced_folders = set(self._version.folders)
        return [
            f"{self._folder.path}/{name}"
            for name in self._leaf_folders("data/write=*")
            if name not in referenced_folders
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        root = self._folder.path
        if not folders:
            return create_empty_df(self.spark, self.schema)
        encoded_cols = [
            name
            for name in self._text_levels
            if any(f"/{name}={UNSAFE_VALUE_MARKER}/" in f"{path}/" for path in folders)
        ]
        reader = self.spark.read.schema(
            get_storage_schema(self.schema, encoded_cols)
        ).option("basePath", f"{root}/data")
        listing_parallelism = str(self.spark.sparkContext.defaultParallelism)
        with sql_settings(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
            },
        ):
            df = reader.parquet(*(f"{root}/{name}" for name in folders))
        return decode_partition_values(df, encoded_cols).to(self.schema)

    def _rewrite(self, folders: list[str]) -> None:
        added_folders = self._write(
            self._read(folders).hint("rebalance"), max(map(_parse_tier, folders)) + 1
        )
        latest_version = self._latest()
        if not set(folders).issubset(latest_version.folders):
            raise ConcurrentModificationError(self._folder.path)
        self._commit(latest_version, set(folders), added_folders)

    def _latest(self) -> _Version | None:
        manifest_path = self._folder.last("versions/*.json")
        return manifest_path and _Version(
            **json.loads(self._folder.read_text(manifest_path))
        )

    def _commit(
        self,
        base_version: _Version,
        removed_folders: set[str],
        added_folders: list[str],
    ) -> None:
        retained_folders = [
            name for name in base_version.folders if name not in removed_folders
        ]
        new_version = base_version._replace(
            number=base_version.number + 1, folders=retained_folders + added_folders
        )
        self._folder.create_text(new_version.file(), json.dumps(new_version._asdict()))
        self._version = new_version
        self._own_files.update(added_folders, [new_version.file()])
        self._retired_at.update(
            dict.fromkeys(
                self._own_files & {*removed_folders, base_version.file()},
                time.monotonic(),
            )
        )
        self.purge(grace=READER_GRACE_PERIOD)

    def _write(self, df: DataFrame, tier: int = 0) -> list[str]:
        """Write `df` to a new folder. Rebalancing produces one file per small partition and splits skewed partitions."""
        write_dir = f"data/write={tier}w{uuid.uuid4().hex}"
        df = encode_partition_values(df.to(self.schema), self._text_levels)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
            df = df.sortWithinPartitions(*self.partition_by, *self._version.sort_by)
        with sql_settings(
            df.sparkSession,
            PARQUET_SETTINGS | (_PARALLEL_WRITE_CONF if self.partition_by else {}),
        ):
            df.write.partitionBy(*self.partition_by).parquet(
                f"{self._folder.path}/{write_dir}"
            )
        return self._leaf_folders(write_dir)

    def _leaf_folders(self, pattern: str) -> list[str]:
        return self._folder.glob(
            "/".join([pattern, *(f"{column}=*" for column in self.partition_by)])
        )


def _parse_tier(folder: str) -> int:
    return int(folder.removeprefix("data/write=").partition("w")[0])


def _parse_partition(folder: str) -> Partition:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[2:]
    )
