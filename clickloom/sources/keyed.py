"""A table of the latest values per key, for streams that update only a few rows per micro-batch."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.versioned import Batch, Partition, VersionedTable

# In the stored schema, this column separates the key columns from the value columns.
REVISION = "revision"
_MAX_WRITES = 16


class KeyedTable:
    """A merge-on-read table: upserts append rows, while reads and periodic compaction keep the latest per key.

    `key` and `values` are DDL schemas, and `partition_by` must be a subset of the key columns.
    Only one stream may write to the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        values: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.table = VersionedTable(
            spark, path, key and f"{key}, {REVISION} BIGINT, {values}", partition_by
        )
        columns = self.table.schema.names
        self._key = columns[: columns.index(REVISION)]
        self._values = columns[columns.index(REVISION) + 1 :]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(None).drop(REVISION)

    def upsert(self, updates: DataFrame, batch: Batch) -> None:
        """Upsert `updates`, which must contain at most one row per key."""
        self.table.append(
            updates.withColumn(REVISION, F.lit(self.table.version())), batch
        )
        if fragmented_partitions := self.table.scattered(_MAX_WRITES):
            self.table.replace(
                self._latest(fragmented_partitions), fragmented_partitions
            )

    def _latest(self, partitions: Collection[Partition] | None) -> DataFrame:
        df = self.table.read(partitions)
        if not self.table.scattered(1):
            return df
        latest_exprs = (
            F.max_by(name, REVISION).alias(name) for name in (REVISION, *self._values)
        )
        return df.groupBy(*self._key).agg(*latest_exprs)
