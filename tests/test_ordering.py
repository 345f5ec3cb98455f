"""Test that sliced window functions match unsliced results and spread hot keys across tasks."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickloom.operators.ordering import SlicedOrder
from clickloom.runtime import sql_settings
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import make_df

SCHEMA = "key STRING, time BIGINT, seq BIGINT, value BIGINT"
TIME_GENERATORS = {
    "spread out": lambda rng: rng.randrange(-500, 500),
    "one instant": lambda rng: 7,
    "floods among others": lambda rng: rng.choice([7, 8, rng.randrange(20), None]),
    "beyond exact doubles": lambda rng: 2**62 + rng.randrange(2_000),
}


def make_rows(time_generator, count=3_000):
    rng = random.Random(1)
    keys = ["hot", None, *map(str, range(300))]
    weights = [300, 150, *[1] * 300]
    seqs = rng.sample(range(-(10**9), 10**9), count)
    return [
        (
            rng.choices(keys, weights)[0],
            time_generator(rng),
            seq,
            rng.choice([None, 1, -2, 5]),
        )
        for seq in seqs
    ]


@pytest.mark.parametrize("times", TIME_GENERATORS)
def test_sliced_windows_match_sequential_reference(spark, times):
    rows = make_rows(TIME_GENERATORS[times])
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1] is not None, row[1], row[2])
    )
    for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0]):
        total = previous = None
        for row_number, (_, _, seq, value) in enumerate(group, 1):
            expected.append((seq, total, previous, row_number))
            total = total if value is None else (total or 0) + value
            previous = value

    df = make_df(spark, SCHEMA, rows)
    order = SlicedOrder.of(df, ["key"], "time", "seq")
    running_total_df = order.running(df, total=(F.sum, F.col("value")))
    result_df = order.position(
        order.previous(running_total_df, "value", "previous"), "place"
    )

    assert len(order.hot_groups) == 2
    assert_same_rows(
        collect_sorted_rows(result_df.select("seq", "total", "previous", "place")),
        expected,
    )


@pytest.mark.parametrize("times", ["spread out", "one instant"])
def test_hot_key_is_split_across_partitions(spark, times):
    df = make_df(spark, SCHEMA, make_rows(TIME_GENERATORS[times]))
    with sql_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        numbered_df = SlicedOrder.of(df, ["key"], "time", "seq").position(df, "place")
        rows = collect_sorted_rows(
            numbered_df.select("key", "place", F.spark_partition_id())
        )
    partition_ids = [partition_id for key, _, partition_id in rows if key == "hot"]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 8


def test_shuffles_once_without_hot_keys(spark):
    df = spark.range(2_000).select((F.col("id") % 1_000).alias("key"), "id")
    numbered_df = SlicedOrder.of(df, ["key"], "id").position(df, "place")
    assert (
        numbered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
