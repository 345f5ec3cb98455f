"""Read and compact the tables written by the jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.folders import Folder
from clickloom.sources.keyed import REVISION, KeyedTable
from clickloom.sources.session_store import SessionStore
from clickloom.sources.versioned import VersionedTable


def open_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a table written by a job, such as an archive, a store or a quarantine table."""
    if not Folder(spark, table_dir).glob("versions"):
        return spark.read.parquet(table_dir)
    table = VersionedTable(spark, table_dir)
    if table.partition_by == ["end_day"]:
        # Any session gap no larger than the one used by the job yields the same sessions.
        return SessionStore(spark, table_dir, gap=timedelta(milliseconds=1)).read()
    return (
        KeyedTable(spark, table_dir).read()
        if REVISION in table.schema.names
        else table.read()
    )


def compact_table(
    spark: SparkSession, table_dir: str, max_writes: int = 1
) -> list[str]:
    """Compact partitions fragmented by micro-batch writes and return the unreferenced folders.

    The list includes in-progress writes, so only delete these folders while no job is running.
    """
    table = VersionedTable(spark, table_dir)
    table.compact(max_writes)
    return table.unused_folders()
