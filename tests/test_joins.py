"""Test temporal joins against brute-force references and check that their plans handle key skew."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickloom.functions.times import as_utc
from clickloom.operators import joins
from clickloom.runtime import sql_settings
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import make_df

SCHEMA = "seq BIGINT, key STRING, ts TIMESTAMP, asks BOOLEAN"
WINDOW = timedelta(microseconds=7)


@pytest.fixture(scope="module")
def rows():
    """Generate rows microseconds apart on both sides of the Unix epoch to hit every window and time bucket boundary."""
    rng = random.Random(3)
    timestamps = [
        None,
        *(
            as_utc("1970-01-01") + timedelta(microseconds=offset)
            for offset in range(-150, 150)
        ),
    ]
    return [
        (
            seq,
            rng.choice(["a", "a", "b", "", None]),
            rng.choice(timestamps),
            rng.random() < 0.8,
        )
        for seq in range(900)
    ]


def get_candidate_marks(left_row, all_rows):
    _, key, ts, _ = left_row
    return [
        (row[2], row[0])
        for row in all_rows
        if not row[3] and row[1] == key and None not in (key, ts, row[2])
    ]


def test_flags_match_brute_force(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    left_df = df.filter("asks")
    right_df = df.filter("NOT asks")
    followed_df = joins.flag_followed_by(left_df, right_df, ["key"], WINDOW, "followed")
    result_df = joins.flag_preceded_by(
        followed_df, right_df, ["key"], WINDOW, "preceded"
    )
    expected = [
        (
            row[0],
            any(
                row[2] < ts <= row[2] + WINDOW
                for ts, _ in get_candidate_marks(row, rows)
            ),
            any(
                row[2] - WINDOW <= ts < row[2]
                for ts, _ in get_candidate_marks(row, rows)
            ),
        )
        for row in rows
        if row[3]
    ]
    assert_same_rows(
        collect_sorted_rows(result_df.select("seq", "followed", "preceded")), expected
    )


def test_asof_joins_match_brute_force(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    match_struct = F.struct("ts", "seq")
    left_rows = [
        (row[0], row[2], get_candidate_marks(row, rows)) for row in rows if row[3]
    ]
    no_match = (None, None)

    backward_df = joins.asof_join_backward(
        df, ["key"], F.col("asks"), found=match_struct
    ).select("seq", "found.*")
    expected_backward = [
        (seq, *max((c for c in candidates if c[0] < ts), default=no_match))
        for seq, ts, candidates in left_rows
    ]
    assert_same_rows(collect_sorted_rows(backward_df), expected_backward)

    forward_df = joins.asof_join_forward(
        df, ["key"], F.col("asks"), found=match_struct
    ).select("seq", "found.*")
    expected_forward = [
        (seq, *min((c for c in candidates if c[0] > ts), default=no_match))
        for seq, ts, candidates in left_rows
    ]
    assert_same_rows(collect_sorted_rows(forward_df), expected_forward)


@pytest.mark.parametrize(
    ("tenants", "is_broadcast"), [(100_000, True), (100_001, False)]
)
def test_settings_are_broadcast_only_within_row_limit(spark, tenants, is_broadcast):
    settings_df = spark.range(tenants).selectExpr(
        "string(id) AS tenant_id", "int(id) AS recent_days"
    )
    tenants_df = make_df(spark, "tenant_id STRING", [("7",), ("unlisted",)])
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.with_tenant_setting(
            tenants_df, settings_df, "recent_days", 30
        )
        assert collect_sorted_rows(joined_df) == [("7", 7), ("unlisted", 30)]
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_rows_are_repeated_across_block_boundaries(spark):
    repeat_counts = [1, 65_536, 65_537]
    repeated_df = joins.repeat_rows(
        make_df(spark, "times BIGINT", [(n,) for n in repeat_counts]),
        F.col("times"),
        "number",
    )
    summary_df = repeated_df.groupBy("times").agg(F.count("*"), F.sum("number"))
    assert collect_sorted_rows(summary_df) == [
        (n, n, n * (n + 1) // 2) for n in repeat_counts
    ]


def test_window_must_be_positive(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    with pytest.raises(ValueError, match="positive"):
        joins.flag_followed_by(df, df, ["key"], timedelta(0), "followed")


def test_aqe_splits_skewed_time_bucket(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key",
        "timestamp_seconds(0) AS ts",
        "sha2(string(id), 256) AS load",
    )
    scaled_down_cluster_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with sql_settings(spark, scaled_down_cluster_conf):
        flagged_df = joins.flag_followed_by(
            skewed_df, skewed_df, ["key"], WINDOW, "followed"
        )
        assert flagged_df.toArrow().num_rows == 30_000
    assert "skew=true" in flagged_df._jdf.queryExecution().executedPlan().toString()
