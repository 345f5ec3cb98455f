"""Test that physical plans stay scalable: pruned scans, equi-joins and no row-at-a-time Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from clickloom.operators.sessions import sessionize_by_arrival, build_arrival_spans
from clickloom.plans.catalog import all_queries
from clickloom.runtime import sql_settings

# Disable auto-broadcast: the test tables are small enough to trigger it, but none would be on a cluster.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}

REPORTS = [
    "ad_sessions",
    "attribute_click_to_basket",
    "attribute_impressions",
    "attributed_revenue",
    "campaign_funnel",
    "click_burst_users",
    "daily_metrics",
    "decode_shopper_events",
    "last_click_across_sessions",
    "late_event_report",
    "replay_log_range",
    "rolling_campaign_reach",
    "session_summary",
    "session_summary_by_arrival",
    "shard_balance_plan",
    "top_campaigns",
    "view_through_baskets",
    "watermark_late_events",
]


@pytest.fixture(scope="module")
def plans(spark, awkward_dir, for_each_name):
    def get_physical_plan(name):
        return (
            all_queries()[name](spark, awkward_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with sql_settings(spark, NO_BROADCAST_CONF):
        return {
            name: future.result()
            for name, future in for_each_name(get_physical_plan).items()
        }


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_unscalable_operators(plans, name):
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plans[name]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_only_tenant_settings_are_broadcast(plans, name):
    assert plans[name].count("BroadcastExchange") == plans[name].count(
        "tenant_settings.parquet"
    )


@pytest.mark.parametrize("name", REPORTS)
def test_wide_context_column_is_pruned(plans, name):
    assert not re.findall("ReadSchema: .*context", plans[name])


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("daily_metrics", "EqualTo(event_type,ADD_TO_CART)"),
        ("replay_log_range", "LessThan(arrival_ts,"),
    ],
)
def test_filters_are_pushed_down(plans, name, pushed):
    assert pushed in plans[name]


@pytest.mark.parametrize(
    ("name", "shuffles"), [("session_summary", 2), ("daily_metrics", 4)]
)
def test_number_of_shuffles(plans, name, shuffles):
    assert plans[name].count("Exchange") == shuffles


@pytest.mark.parametrize("name", ["top_campaigns"])
def test_top_n_limit_is_applied_before_shuffle(plans, name):
    assert re.search("WindowGroupLimit .* 10, Partial", plans[name])


def test_arrival_sessionization_shuffles_once_without_skew(spark, capsys):
    events_df = spark.range(5_000).selectExpr(
        "id AS seq",
        "timestamp_seconds(id) AS arrival_ts",
        "string(id % 2000) AS user_id",
        "id AS event_time",
    )
    sessionize_by_arrival(
        build_arrival_spans(events_df.withColumn("event_type", F.lit("view")))
    ).explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "user_id"
    ]
