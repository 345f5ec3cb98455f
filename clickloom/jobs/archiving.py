"""Load, repair and export the historical archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.events import is_null_or_empty
from clickloom.operators.decoding import accepted, rejected
from clickloom.sources.archive import (
    ALL_PARTITION_COLUMNS,
    DAY_PARTITION_COLUMNS,
    Archive,
)
from clickloom.sources.tables import write_table
from clickloom.sources.versioned import VersionedTable


def merge_into_archive(events: DataFrame, archive_dir: str) -> DataFrame:
    """Idempotently merge new or replayed events into the archive, using `seq` as the merge key.

    Events missing a tenant or timestamp cannot be partitioned and are quarantined in `<archive>/unplaced`.
    Returns `rows_before`, `rows_added` and `rows_after` (read back from the archive) per tenant and day.
    """
    spark = events.sparkSession
    reject_reason = F.when(is_null_or_empty("tenant_id"), "missing_tenant").when(
        F.col("ts").isNull(), "missing_time"
    )
    validated = events.withColumn("reject_reason", reject_reason)
    quarantine = VersionedTable(spark, f"{archive_dir}/unplaced", validated.schema)
    new_rejects = rejected(validated).join(quarantine.read(), "seq", "left_anti")
    if not new_rejects.isEmpty():
        quarantine.append(new_rejects)

    archive = Archive(spark, archive_dir)
    rows_before = archive.read().select(
        *DAY_PARTITION_COLUMNS, F.lit(1).alias("rows_before")
    )
    rows_added = archive.merge(accepted(validated))
    rows_after = archive.read().select(
        *DAY_PARTITION_COLUMNS, F.lit(1).alias("rows_after")
    )
    return (
        rows_before.unionByName(rows_added, allowMissingColumns=True)
        .unionByName(rows_after, allowMissingColumns=True)
        .groupBy(*DAY_PARTITION_COLUMNS)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("rows_before", "rows_added", "rows_after")
            )
        )
    )


def summarize_archive(archived_events: DataFrame) -> DataFrame:
    """Return the event count, distinct user count and maximum `seq` per tenant, day, hour and event type."""
    return archived_events.groupBy(*ALL_PARTITION_COLUMNS).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.max("seq").alias("last_seq"),
    )


def export_tenant_events(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    tenant_id: str,
    campaign_id: str | None = None,
    event_type: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Export one tenant's archived events to a new directory and return the written table.

    Only the tenant's partitions in the inclusive date range are scanned. The campaign, event type and
    date filters are optional, but the tenant is required.
    """
    events = Archive.existing(spark, archive_dir).scan(tenant_id, first_day, last_day)
    for column, value in {"campaign_id": campaign_id, "event_type": event_type}.items():
        if value is not None:
            events = events.filter(F.col(column) == value)
    context_columns = (
        F.col("context")[name].alias(name) for name in ("page", "device")
    )
    return write_table(
        events.select(
            "seq", "user_id", "session_id", "product_id", "ts", "dt", *context_columns
        ),
        output_dir,
    )
