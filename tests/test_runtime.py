"""Tests for the shared directory and safe use of the caller's SparkSession."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from clickloom import runtime


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = runtime.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_sql_settings_are_restored_after_overlapping_contexts(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    first, second = (runtime.sql_settings(spark, {conf_key: "77"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "77"
    assert spark.conf.get(conf_key) == original_value


def test_run_concurrently_finishes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_scratch_tables_deletes_only_its_own_files_on_exit(spark):
    with runtime.scratch_tables(spark) as materialize_scratch:
        scratch_df = materialize_scratch(spark.range(3))
        materialized_df = runtime.materialize(scratch_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_df.inputFiles()
    )
    assert materialized_df.count() == 3
