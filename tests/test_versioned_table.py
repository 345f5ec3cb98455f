"""Tests for atomic, idempotent table writes and which files they are allowed to delete."""

import pytest
from pyspark.sql import functions as F

from clickloom.sources.partitioning import UNSAFE_VALUE_MARKER, to_partition_value
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.versioned import (
    Batch,
    ConcurrentModificationError,
    VersionedTable,
)
from tests.compare import collect_sorted_rows
from tests.rows import make_df

SCHEMA = "part STRING, key STRING, value BIGINT"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "a table"), SCHEMA, ["part"])


def test_arbitrary_partition_values_round_trip(spark, open_table):
    unsafe_values = [
        "",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "\0",
        UNSAFE_VALUE_MARKER,
    ]
    safe_values = [
        " ",
        "😀" * 56,
        "007",
        "1e3",
        "a/b=c",
        "%41",
        "é春",
        "a*{b},[c]",
        "line\nbreak",
        "A",
        "a",
        "..",
        "null",
    ]
    df = make_df(
        spark, SCHEMA, [(value, "k", 1) for value in safe_values + unsafe_values]
    )
    open_table().append(df)
    assert collect_sorted_rows(open_table().read()) == collect_sorted_rows(df)
    assert (
        open_table().partitions()
        == open_table().partitions_of(df)
        == {(value,) for value in [*safe_values, UNSAFE_VALUE_MARKER]}
    )
    assert [
        to_partition_value(value) for value in safe_values + unsafe_values
    ] == safe_values + [UNSAFE_VALUE_MARKER] * len(unsafe_values)


def test_batch_is_applied_once_per_writer(spark, open_table):
    df = make_df(spark, SCHEMA, [("p", "k", 1)])
    for batch in [
        Batch("a", 0),
        Batch("a", 0),
        Batch("a", 1),
        Batch("b", 0),
        Batch("a", 0),
    ]:
        open_table().merge(df, ["part", "key"], [F.sum("value").alias("value")], batch)
    assert collect_sorted_rows(open_table().read()) == [("p", "k", 3)]


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshot(
    spark, open_table
):
    table = open_table()
    initial_rows = [("p", "a", 1), ("p", "b", 2), ("q", "a", 3)]
    table.append(make_df(spark, SCHEMA, initial_rows))
    snapshot_df = table.read()
    unaffected_files = table.read({("q",)}).inputFiles()

    table.upsert(
        make_df(spark, SCHEMA, [("p", "a", 9), ("r", "a", 8)]), ["part", "key"]
    )

    assert collect_sorted_rows(table.read()) == [
        ("p", "a", 9),
        ("p", "b", 2),
        ("q", "a", 3),
        ("r", "a", 8),
    ]
    assert table.read({("q",)}).inputFiles() == unaffected_files
    assert collect_sorted_rows(snapshot_df) == initial_rows


def test_failed_write_leaves_table_unchanged(spark, open_table):
    df = make_df(spark, SCHEMA, [("p", "a", 1)])
    open_table().append(df)
    with pytest.raises(Exception, match="disk full"):
        open_table().replace(
            df.repartition(2).withColumn(
                "value", F.raise_error("disk full").cast("long")
            )
        )
    assert collect_sorted_rows(open_table().read()) == [("p", "a", 1)]


def test_concurrent_writers_conflict_only_on_replaced_data(spark, open_table):
    df = make_df(spark, SCHEMA, [("p", "a", 1)])
    open_table().append(df)
    open_table().append(df)
    stream_writer, compactor, other_writer, stale_writer = (
        open_table() for _ in range(4)
    )

    stream_writer.append(df)
    other_writer.replace(make_df(spark, SCHEMA, [("q", "a", 2)]), {("q",)})
    with pytest.raises(ConcurrentModificationError):
        stale_writer.replace(df, {("p",)})
    assert compactor.compact() == {("p",)}
    with pytest.raises(ConcurrentModificationError):
        stale_writer.compact()
    stream_writer.append(df)

    assert collect_sorted_rows(open_table().read()) == [("p", "a", 1)] * 4 + [
        ("q", "a", 2)
    ]
    assert len(open_table().read({("p",)}).inputFiles()) == 3


def test_purge_deletes_only_files_from_current_run(spark, open_table):
    open_table().append(make_df(spark, SCHEMA, [("earlier", "a", 1)]))
    table = open_table()
    table.append(make_df(spark, SCHEMA, [("own", "a", 1)]))
    table.replace(None)
    assert len(table.unused_folders()) == 2

    table.purge()

    assert [folder.rpartition("/")[2] for folder in table.unused_folders()] == [
        "part=earlier"
    ]
    assert collect_sorted_rows(open_table().read()) == []


def test_opening_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path))


def test_appends_trigger_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clickloom.sources.versioned._TIER_WRITES", 3)
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    for row_id in range(10):
        table.append(spark.range(row_id, row_id + 1))
    assert collect_sorted_rows(table.read()) == [
        (row_id,) for row_id in range(10)
    ] and not table.scattered(2)


def test_keyed_table_appends_changes_and_reads_latest_row_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.sources.keyed._MAX_WRITES", 2)
    table = KeyedTable(spark, str(tmp_path), "key STRING", "value INT")
    for batch_id, (rows, expected_stored_count) in enumerate(
        [([("a", 1), ("b", 1)], 2), ([("a", None)], 3), ([("a", 0)], 2)]
    ):
        table.upsert(
            make_df(spark, "key STRING, value INT", rows), Batch("w", batch_id)
        )
        assert table.table.read().count() == expected_stored_count
        assert collect_sorted_rows(KeyedTable(spark, str(tmp_path)).read()) == [
            rows[0],
            ("b", 1),
        ]
