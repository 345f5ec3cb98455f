"""Store of recent metrics: one total per tenant, campaign, day or hour, and metric, partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.domain import METRIC_KEY, RECENT_DAYS, SERIES_KEY
from clickloom.operators.routing import with_cutoff_date
from clickloom.runtime import materialize
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.versioned import Batch, Partition, VersionedTable


def open_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table of `schemas.TOTAL` rows, partitioned by each window's `metric_date`."""
    return KeyedTable(
        spark,
        path,
        f"{schemas.TOTAL_KEY}, metric_date DATE",
        "metric_value BIGINT",
        ["metric_date"],
    )


class MetricStore:
    """Daily totals, each with the `last_update_id` of the update that set it, if any.

    Every change is atomic and rewrites only the affected date partitions. The streaming pipeline
    also stores hourly totals in the `hours` table under the store's folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            f"{schemas.METRIC}, last_update_id BIGINT",
            ["metric_date"],
            SERIES_KEY,
        )
        self.hours = open_totals_table(spark, f"{path}/hours")

    def read(self) -> DataFrame:
        """Read the current daily totals."""
        return self.table.read()

    def read_totals(self) -> DataFrame:
        """Read the union of the hourly and daily totals as `schemas.TOTAL`."""
        window_start = F.timestamp_seconds(
            F.unix_date("metric_date").cast("long") * 86_400
        )
        daily_totals = self.read().withColumns(
            {"grain": F.lit("day"), "window_start": window_start}
        )
        return daily_totals.unionByName(self.hours.read(), allowMissingColumns=True).to(
            StructType.fromDDL(schemas.TOTAL)
        )

    def upsert_totals(self, totals: DataFrame, batch: Batch) -> None:
        """Upsert a stream's hourly and daily totals. `totals` must include `metric_date`."""
        self.hours.upsert(totals.filter(F.col("grain") == "hour"), batch)
        self.upsert(
            totals.filter(F.col("grain") == "day").withColumn(
                "update_id", F.lit(self.table.version())
            ),
            batch,
        )

    def load(self, metrics: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite all daily totals with `metrics`."""
        self.table.replace(metrics, batch=batch)

    def upsert(self, updates: DataFrame, batch: Batch | None = None) -> None:
        """Upsert totals, keeping the highest `update_id` per key regardless of arrival order."""
        latest_update = F.max(F.struct("last_update_id", "metric_value"))
        self.table.merge(
            updates.select(
                *METRIC_KEY, "metric_value", F.col("update_id").alias("last_update_id")
            ),
            METRIC_KEY,
            [
                latest_update[name].alias(name)
                for name in ("metric_value", "last_update_id")
            ],
            batch,
        )

    def correct(self, counts: DataFrame, start_date: date, end_date: date) -> DataFrame:
        """Overwrite an inclusive date range with `counts` and return each key's old value, new value and `change_kind`."""
        partitions = {
            key
            for key in self.table.partitions()
            if str(start_date) <= key[0] <= str(end_date)
        }
        old_value = F.col("old_value")
        new_value = F.col("new_value")
        change_kind = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(new_value.isNull(), "deleted")
            .when(old_value == new_value, "unchanged")
            .otherwise("updated")
        )
        existing_df = (
            self.table.read(partitions)
            .withColumnRenamed("metric_value", "old_value")
            .withColumn("stored", F.lit(True))
        )
        recomputed_df = counts.withColumnRenamed("metric_value", "new_value")
        changes = materialize(
            existing_df.join(recomputed_df, list(METRIC_KEY), "full").withColumn(
                "change_kind", change_kind
            )
        )

        changed_partitions = self.table.partitions_of(
            changes.filter(F.col("change_kind") != "unchanged")
        )
        if changed_partitions:
            corrected_df = changes.filter(
                new_value.isNotNull() & _metric_date_in(changed_partitions)
            ).withColumn("metric_value", new_value)
            self.table.replace(corrected_df, changed_partitions)
        return changes.select(*METRIC_KEY, old_value, new_value, "change_kind")

    def drop_before(self, cutoff: date) -> None:
        """Drop the date partitions before `cutoff` for all tenants, without rewriting any data."""
        for table in (self.table, self.hours.table):
            if expired_partitions := {
                key for key in table.partitions() if key[0] < str(cutoff)
            }:
                table.replace(None, expired_partitions)
                table.purge(expired_partitions)

    def expire(
        self,
        today: date,
        recent_days: int = RECENT_DAYS,
        tenant_settings: DataFrame | None = None,
    ) -> None:
        """Delete rows older than their tenant's retention window."""
        is_expired = F.col("metric_date") < F.col("cutoff_date")
        for table in filter(VersionedTable.exists, (self.table, self.hours.table)):
            if partitions := table.partitions_of(
                with_cutoff_date(
                    table.read(), today, recent_days, tenant_settings
                ).filter(is_expired)
            ):
                table.replace(
                    with_cutoff_date(
                        table.read(partitions), today, recent_days, tenant_settings
                    ).filter(~is_expired),
                    partitions,
                )
                table.purge(partitions)


def _metric_date_in(partitions: Collection[Partition]) -> Column:
    return F.col("metric_date").cast("string").isin([day for (day,) in partitions])
