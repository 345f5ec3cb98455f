"""Test that every catalog query with reference SQL returns the same rows as that SQL."""

import inspect

import pytest

from clickloom.plans.catalog import all_queries
from clickloom.runtime import sql_settings
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir, for_each_name):
    """Run the queries with auto-broadcast disabled to mimic a cluster, where no table is small enough to broadcast."""
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return for_each_name(lambda name: QUERIES[name](spark, awkward_dir).toArrow())


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_matches_sql_on_edge_case_data(results, awkward_dir, name):
    assert (
        assert_matches_sql(results[name].result(), awkward_dir, SQL_BY_QUERY[name]) > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        "decode_ad_events",
        "session_summary",
        "daily_metrics",
        "campaign_click_to_basket",
        "session_summary_job",
    ],
)
def test_matches_sql_on_sample_data_with_whole_stage_codegen(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    with sql_settings(spark, {"spark.sql.codegen.wholeStage": "true"}):
        assert (
            assert_matches_sql(
                QUERIES[query](spark, data_dir), data_dir, SQL_BY_QUERY[query]
            )
            > 0
        )
