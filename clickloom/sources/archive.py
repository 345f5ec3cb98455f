"""Historical archive of all raw ad events, including late arrivals, partitioned by UTC event date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.times import utc_date, utc_hour
from clickloom.operators.scoping import filter_by_tenant, filter_by_date_range
from clickloom.runtime import materialize
from clickloom.sources.partitioning import to_partition_value
from clickloom.sources.versioned import Batch, VersionedTable

DAY_PARTITION_COLUMNS = ("tenant_id", "dt")
ALL_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "hour", "event_type")


class Archive:
    """Ad events partitioned by tenant and date, plus hour and event type if included in `partition_by`.

    Files are sorted by event type and campaign so that filters on them can skip most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = DAY_PARTITION_COLUMNS,
        events: str = schemas.AD_EVENT,
    ):
        if tuple(partition_by[:2]) != DAY_PARTITION_COLUMNS or not set(
            partition_by
        ) <= set(ALL_PARTITION_COLUMNS):
            raise ValueError(
                f"Partition levels are {DAY_PARTITION_COLUMNS}, then any of {ALL_PARTITION_COLUMNS[2:]}; not {partition_by}."
            )
        schema = f"{events}, dt DATE, hour STRING"
        self.table = VersionedTable(
            spark,
            path,
            schema,
            partition_by,
            sort_by=("event_type", "campaign_id", "ts"),
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Archive":
        """Open an existing archive, raising if it is missing so that a mistyped path does not read as empty."""
        archive = cls(spark, path)
        if not archive.table.exists():
            raise FileNotFoundError(f"There is no archive at {path}.")
        return archive

    def read(self) -> DataFrame:
        """Read all events, including the `dt` and `hour` ('00' to '23') columns."""
        return self.table.read()

    def scan(
        self,
        tenant_id: str,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Read one tenant's events in an inclusive date range, pruning other partitions before file listing."""
        tenant = to_partition_value(tenant_id or "")
        start = str(start_date or date.min)
        end = str(end_date or date.max)
        partitions = {
            key
            for key in self.table.partitions()
            if key[0] == tenant and start <= key[1] <= end
        }
        return filter_by_date_range(
            filter_by_tenant(self.table.read(partitions), tenant_id),
            start_date,
            end_date,
        )

    def register(self, view_name: str) -> DataFrame:
        """Register the current snapshot of the archive as a temporary view."""
        self.read().createOrReplaceTempView(view_name)
        return self.table.spark.table(view_name)

    def append(self, events: DataFrame, batch: Batch | None = None) -> None:
        """Append events, each of which must have a `tenant_id` and a `ts`."""
        self.table.append(_with_partition_columns(events), batch)

    def rebuild(self, events: DataFrame) -> None:
        """Overwrite the entire archive with `events`."""
        self.table.replace(_with_partition_columns(events))

    def merge(self, replay: DataFrame) -> DataFrame:
        """Insert events whose `seq` is not yet archived and return `rows_added` per partition.

        Only partitions present in `replay` are scanned. Those with new rows are compacted and
        replaced atomically; all others are left untouched. In a multi-format archive, the merge
        key is `seq` and `source_format`.
        """
        replay = _with_partition_columns(replay)
        partition_columns = self.table.partition_by
        merge_keys = [
            name for name in ("seq", "source_format") if name in self.table.schema.names
        ]
        new_events = replay.join(
            self.table.read(self.table.partitions_of(replay)), merge_keys, "left_anti"
        )
        count_exprs = (
            F.count_distinct(*merge_keys).alias("rows_added"),
            F.count("*").alias("rows_offered"),
        )
        insert_counts = materialize(
            new_events.groupBy(*partition_columns).agg(*count_exprs)
        )
        changed_partitions = self.table.partitions_of(insert_counts)
        if changed_partitions:
            # Deduplication requires an expensive sort of full rows by `seq`, so skip it unless there are duplicates.
            if not insert_counts.filter("rows_offered > rows_added").isEmpty():
                new_events = new_events.dropDuplicates(merge_keys)
            self.table.replace(
                self.table.read(changed_partitions).unionByName(
                    new_events, allowMissingColumns=True
                ),
                changed_partitions,
            )
        return insert_counts.drop("rows_offered")


def _with_partition_columns(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"dt": utc_date("ts"), "hour": F.lpad(utc_hour("ts").cast("string"), 2, "0")}
    )
