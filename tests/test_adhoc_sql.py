"""Test that ad hoc SQL is restricted to a single tenant and date range."""

from datetime import timedelta

import pytest

from clickloom import schemas
from clickloom.domain import AD_CLICK
from clickloom.jobs.adhoc import query_archive, run_statements
from clickloom.sources.archive import Archive
from tests.compare import collect_sorted_rows
from tests.rows import NOON, make_ad_event, ad_events, at, make_df

EVENT_DATE = NOON.date()


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive"))
    events = [
        make_ad_event(AD_CLICK, seq=1),
        make_ad_event(AD_CLICK, tenant_id="rival"),
        make_ad_event(AD_CLICK, at(days=1)),
    ]
    Archive(spark, path).append(ad_events(spark, events))
    Archive(spark, path).read().write.saveAsTable("everyone")
    ad_events(spark, events).createGlobalTempView("ad_events")
    yield path
    spark.catalog.dropGlobalTempView("ad_events")
    spark.sql("DROP TABLE everyone")


def test_query_is_scoped_to_tenant_and_date_range(spark, archive_dir):
    sql = "WITH mine AS (SELECT * FROM AD_EVENTS WHERE campaign_id = :campaign) SELECT seq, hour(ts) FROM mine"
    assert collect_sorted_rows(
        query_archive(
            spark, archive_dir, sql, "t", EVENT_DATE, EVENT_DATE, {"campaign": "c"}
        )
    ) == [(1, 12)]
    assert (
        collect_sorted_rows(
            query_archive(
                spark,
                archive_dir,
                sql,
                "t",
                EVENT_DATE,
                EVENT_DATE,
                {"campaign": "' OR ''='"},
            )
        )
        == []
    )
    assert not spark.catalog.tableExists("ad_events")


# Synthetic attempts to bypass tenant isolation.
@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM everyone",
        "SELECT * FROM default.everyone",
        "SELECT * FROM global_temp.ad_events",
        "SELECT (SELECT max(tenant_id) FROM global_temp.ad_events)",
        "SELECT ${env:HOME}",
        "SELECT current_user()",
        "SELECT input_file_name() FROM ad_events",
        "SELECT * FROM parquet.`/`",
        "SELECT (SELECT max(seq) FROM Everyone) FROM ad_events",
        "SELECT * FROM ad_events WHERE seq IN (SELECT seq FROM everyone)",
        "SELECT CASE WHEN EXISTS (TABLE everyone) THEN 1 END",
        "WITH ad_events AS (SELECT * FROM everyone) SELECT * FROM ad_events",
        "SELECT * FROM (WITH everyone AS (SELECT 1) TABLE everyone), everyone",
        "SELECT sum(1) OVER w FROM ad_events WINDOW w AS (ORDER BY (SELECT max(seq) FROM everyone))",
        "SELECT * FROM IDENTIFIER('every' || 'one')",
        "SELECT * FROM IDENTIFIER(:name)",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT try_reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT (SELECT CASE WHEN seq > 0 THEN java_method('java.lang.System', 'getenv') END FROM ad_events)",
        "SELECT TRANSFORM(seq) USING 'cat' FROM ad_events",
        "DROP TABLE everyone",
        "WITH rows AS (TABLE ad_events) INSERT INTO everyone TABLE rows",
        "SELECT 1; SELECT 2",
    ],
)
def test_rejects_unauthorized_tables_and_commands(spark, archive_dir, sql):
    with pytest.raises(PermissionError):
        query_archive(
            spark, archive_dir, sql, "t", EVENT_DATE, EVENT_DATE, {"name": "everyone"}
        )


@pytest.mark.parametrize(
    "variable", ["${env:HOME}", "${system:user.dir}", "${spark.checkpoint.dir}"]
)
def test_variables_are_not_substituted(spark, archive_dir, variable):
    assert collect_sorted_rows(
        query_archive(
            spark, archive_dir, f"SELECT '{variable}'", "t", EVENT_DATE, EVENT_DATE
        )
    ) == [(variable,)]


def test_requires_tenant_and_valid_date_range(spark, archive_dir):
    with pytest.raises(ValueError, match="tenant is required"):
        query_archive(spark, archive_dir, "SELECT 1", "", EVENT_DATE, EVENT_DATE)
    for days in (-1, 7):
        with pytest.raises(PermissionError, match="1 to 7 days"):
            query_archive(
                spark,
                archive_dir,
                "SELECT 1",
                "t",
                EVENT_DATE,
                EVENT_DATE + timedelta(days=days),
                max_range_days=7,
            )


def test_rejected_or_failed_statement_does_not_abort_batch(
    spark, archive_dir, tmp_path
):
    count_sql = "SELECT :name AS label, count(*) AS answer FROM ad_events"
    statements = [
        (1, "t", EVENT_DATE, EVENT_DATE, "TABLE everyone", None),
        (
            2,
            "t",
            EVENT_DATE,
            EVENT_DATE,
            "SELECT '' AS label, 1 DIV (seq - 1) AS answer FROM ad_events",
            None,
        ),
        (3, "t", None, EVENT_DATE, count_sql, {"name": "n"}),
        (4, "t", EVENT_DATE, EVENT_DATE, count_sql, {"name": "n"}),
    ]
    result_df = run_statements(
        make_df(spark, schemas.ANALYST_STATEMENT, statements),
        archive_dir,
        f"{tmp_path}/results",
    )
    assert collect_sorted_rows(result_df) == [
        (1, "A query may read only ad_events.", None, None),
        (2, "The query failed: DIVIDE_BY_ZERO.", None, None),
        (3, "A query needs a tenant and both ends of its range.", None, None),
        (4, None, "n", 1),
    ]
