"""Spark session setup and shared storage for intermediate job results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.folders import Folder
from clickloom.sources.tables import write_table

# Parquet has no statistics for Spark's default timestamp encoding, which prevents data skipping on time ranges.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_DEFAULTS = {
    **PARQUET_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STAGE_SETTINGS = {
    # Shuffle files are not needed once the table is written, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_settings_lock = threading.Lock()
_settings_ref_counts: Counter = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under `spark-submit`, which sets it."""
    builder = SparkSession.builder.appName("clickloom").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session that names none falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/clickloom/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory to truncate lineage. The result survives executor loss."""
    return _write_stage(rows, new_workspace_path(rows.sparkSession, "stage"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `materialize` that writes to a temporary directory, which is deleted on exit."""
    scratch_name = f"scratch-{uuid.uuid4().hex}"
    parent_dir = f"{get_shared_dir(spark)}/clickloom"
    try:
        yield lambda rows: _write_stage(
            rows, f"{parent_dir}/{scratch_name}/{uuid.uuid4().hex}"
        )
    finally:
        Folder(spark, parent_dir).remove(scratch_name)


def spread(records: DataFrame) -> DataFrame:
    """Repartition batch log records before expensive per-row work if there are fewer partitions than cores."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if records.isStreaming or records.rdd.getNumPartitions() >= parallelism:
        return records
    return records.repartition(parallelism, "seq")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any exception."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring each one when the last context that overrides it exits."""
    with _settings_lock:
        for name, value in settings.items():
            _original_settings.setdefault((spark, name), spark.conf.get(name, None))
            _settings_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                _settings_ref_counts[spark, name] -= 1
                if not _settings_ref_counts[spark, name]:
                    del _settings_ref_counts[spark, name]
                    _restore_setting(spark, name, _original_settings.pop((spark, name)))


def _write_stage(rows: DataFrame, path: str) -> DataFrame:
    with sql_settings(rows.sparkSession, _STAGE_SETTINGS):
        return write_table(rows, path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _restore_setting(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
