"""Test that batch boundaries, restarts and crashes do not affect results, and that expired state is evicted."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import AD_CLICK, AD_IMPRESSION, ADD_TO_CART
from clickloom.functions.times import DAY, WEEK
from clickloom.jobs.publishing import ingest_ad_events, key_by_campaign, publish_events
from clickloom.jobs.tables import open_table
from clickloom.plans import streams
from clickloom.plans.shared_sql import (
    AD_REJECT_REASON_SQL,
    AD_RECORDS_CTE,
    ON_TIME_SQL,
    ad_sessions_cte,
    facts_cte,
    same_journey_sql,
)
from clickloom.runtime import sql_settings
from clickloom.sources.archive import Archive
from clickloom.sources.avro import read_avro_events, write_avro_events
from clickloom.sources.folders import Folder
from clickloom.sources.log import ShardedLog
from clickloom.sources.tables import read_table
from clickloom.streaming import attribution, insights, intake, metrics, runner, sessions
from clickloom.streaming.runner import OutOfOrder, Pace
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.rows import (
    NOON,
    make_ad_event,
    ad_events,
    make_arrow_table,
    at,
    make_df,
    write_tables,
)

IN_ORDER_PACE = Pace(files_per_batch=1, disorder=timedelta(0))

LOG_TABLE_BY_JOB = {
    "producers_to_store_job": "ad_log",
    "realtime_insights_job": "ad_log",
    "session_summary_job": "shopper_log",
    "stream_session_state": "shopper_log",
    "stream_from_latest": "shopper_log",
    "archive_events_job": "ad_log",
    "stream_ad_sessions": "ad_events",
    "stream_drop_retries": "ad_events",
    "stream_tenant_limits": "ad_events",
    "stream_attribute_impressions": "ad_events",
    "stream_click_to_basket": "ad_events",
    "stream_campaign_metrics": "ad_events",
    "stream_daily_customers": "ad_events",
    "metric_store_upsert_job": "metric_updates",
    "mixed_format_intake_job": "ad_log",
}
STATIC_TABLES = ("tenant_settings", "recent_metrics", "avro_schemas")
FILE_SINK_JOBS = (
    "stream_ad_sessions",
    "stream_drop_retries",
    "stream_attribute_impressions",
    "stream_click_to_basket",
)

# In the edge-case dataset, the Avro log contains the same rows as ad_events.
_BOTH_FORMATS_CTE = f"""{AD_RECORDS_CTE}, both_formats AS (
    SELECT 'json' AS source_format, * FROM ad_records
    UNION ALL BY NAME SELECT 'avro' AS source_format, *, {AD_REJECT_REASON_SQL} AS reject_reason FROM ad_events)"""
TWO_FORMATS_SQL = {
    "mixed_format_intake_job": f"""WITH {_BOTH_FORMATS_CTE}
        SELECT source_format, seq, record.reject_reason, tenant_id, campaign_id, user_id, session_id, product_id,
               event_type, ts, ts::DATE AS dt
        FROM (SELECT source_format, seq, reject_reason FROM both_formats) record
        LEFT JOIN (FROM both_formats WHERE reject_reason IS NULL) USING (source_format, seq)""",
    "producers_to_store_job": f"""WITH {_BOTH_FORMATS_CTE},
        timely AS (FROM both_formats WHERE reject_reason IS NULL AND {ON_TIME_SQL}), {facts_cte("timely")},
        counted AS (
            FROM facts UNION ALL
            SELECT *, 'matched_clicks' FROM touches click WHERE event_type = 'AD_CLICK' AND EXISTS (
                FROM touches seen WHERE seen.event_type = 'AD_IMPRESSION' AND {same_journey_sql("seen", "click")}
                 AND seen.ts < click.ts AND seen.ts >= click.ts - INTERVAL 24 HOUR))
        SELECT grain, tenant_id, campaign_id, date_trunc(grain, ts) AS window_start, metric_type,
               count(*) AS metric_value
        FROM counted, unnest(['hour', 'day']) grains(grain) WHERE metric_date >= '2025-05-01' GROUP BY ALL""",
}


class LogFixture:
    """A file source that grows one file at a time, with output and checkpoint paths for the job that reads it."""

    def __init__(self, root: Path, table: str):
        self.schema = schemas.TABLE_SCHEMAS[table]
        self.path = root / f"{table}.parquet"
        self.path.mkdir(parents=True)
        self.output = str(root / "output")
        self.checkpoint = str(root / "checkpoint")
        self.folders = (str(self.path), self.output, self.checkpoint)

    def add(self, *rows: dict) -> None:
        file_index = len(list(self.path.iterdir()))
        staging_path = self.path / "_draft"
        pq.write_table(make_arrow_table(self.schema, list(rows)), staging_path)
        os.utime(staging_path, (NOON.timestamp() + file_index,) * 2)
        staging_path.rename(self.path / f"{file_index}.parquet")


def crash_after_one_commit(folder, file, text, create=Folder.create_text):
    create(folder, file, text)
    if "/output" in folder.path:
        raise InterruptedError("lost the cluster")


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(checkpoint, "stream/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def runs(spark, awkward_rows, root, for_each_name):
    """Run each predefined streaming query three times as its logs grow. The second run crashes mid-batch."""
    logs = {
        name: {
            table: LogFixture(root / name, table)
            for table in (LOG_TABLE_BY_JOB[name], "ad_avro_log")
        }
        for name in LOG_TABLE_BY_JOB
    }

    def run_job(name: str, start_percent: int, end_percent: int):
        write_tables(
            root / name, **{table: awkward_rows[table] for table in STATIC_TABLES}
        )
        for table, log in logs[name].items():
            rows = sorted(
                awkward_rows[table],
                key=lambda row: (row.get("arrival_ts"), row.get("seq")),
            )
            log.add(
                *rows[len(rows) * start_percent // 100 : len(rows) * end_percent // 100]
            )
        return getattr(streams, name)(spark, str(root / name))

    def run_with_crash(name: str) -> None:
        if name in FILE_SINK_JOBS:
            run_job(name, 27, 53)
            delete_last_commit(f"{root}/{name}/checkpoint")
        else:
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                run_job(name, 27, 53)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            streams,
            "_folders",
            lambda _, name: (f"{root}/{name}/output", f"{root}/{name}/checkpoint"),
        )
        with pytest.MonkeyPatch.context() as partial_run_patch:
            partial_run_patch.setattr(
                streams, "TO_THE_END", Pace(disorder=timedelta(0))
            )
            initial_runs = for_each_name(lambda name: run_job(name, 0, 27))
            partial_run_patch.setattr(Folder, "create_text", crash_after_one_commit)
            crashed_runs = for_each_name(run_with_crash)
        return (
            initial_runs,
            crashed_runs,
            for_each_name(lambda name: run_job(name, 53, 100)),
        )


@pytest.mark.parametrize("name", LOG_TABLE_BY_JOB)
def test_results_are_unaffected_by_batch_boundaries_restarts_and_crashes(
    runs, awkward_dir, name
):
    *_, final_result = (run[name].result() for run in runs)
    sql = TWO_FORMATS_SQL.get(name) or getattr(streams, f"{name.upper()}_SQL")
    assert assert_matches_sql(final_result, awkward_dir, sql) > 0


@pytest.mark.parametrize("name", ["realtime_insights_job"])
def test_realtime_pipeline_output_tables_are_complete(
    spark, runs, root, awkward_dir, name
):
    on_time_cte = (
        f"timely AS (FROM ad_records WHERE reject_reason IS NULL AND {ON_TIME_SQL})"
    )
    checks = {
        "archive": (["seq"], "SELECT seq FROM ad_records WHERE reject_reason IS NULL"),
        "archive/quarantine": (
            ["seq", "payload", "reject_reason"],
            "SELECT seq, payload, reject_reason FROM ad_records WHERE reject_reason IS NOT NULL",
        ),
        "sessions": (
            ["*"],
            f", {ad_sessions_cte('timely')} SELECT * EXCLUDE (campaign_count) FROM sessions",
        ),
        "facts": (["seq"], f", {facts_cte('timely')} SELECT seq FROM facts"),
    }
    for table, (columns, sql) in checks.items():
        df = open_table(spark, f"{root}/{name}/output/{table}").select(*columns)
        assert (
            assert_matches_sql(
                df, awkward_dir, f"WITH {AD_RECORDS_CTE}, {on_time_cte} {sql}"
            )
            > 0
        )


@pytest.fixture
def log(tmp_path):
    return LogFixture(tmp_path, "ad_events")


def read_state_store(spark, log, *columns, **options):
    return collect_sorted_rows(
        spark.read.load(f"{log.checkpoint}/stream", "statestore", **options).selectExpr(
            *columns
        )
    )


@pytest.fixture
def rows_read(monkeypatch):
    """Return a function that counts the Parquet rows read by a checkpoint's queries. Rows count once per scan."""
    started_queries = []
    original_start = runner.Consumer._start

    def spy_start(consumer, writer):
        started_queries.append(
            (consumer._checkpoint.path, query := original_start(consumer, writer))
        )
        return query

    def count_input_rows(checkpoint: str) -> int:
        progress_reports = [
            report
            for path, query in started_queries
            if path.endswith(checkpoint)
            for report in query.recentProgress
        ]
        sources = [source for report in progress_reports for source in report.sources]
        return sum(
            source.numInputRows
            for source in sources
            if "/heartbeats/" not in source.description
        )

    monkeypatch.setattr(runner.Consumer, "_start", spy_start)
    return count_input_rows


def make_edge_case_journey_events() -> list[dict]:
    """Return ten events, including a duplicate, a late event, and some with a null session, campaign, time or type."""
    click = make_ad_event(AD_CLICK, at(seconds=1), seq=1)
    return [
        make_ad_event(AD_IMPRESSION, seq=0),
        click,
        click,
        make_ad_event(ADD_TO_CART, at(seconds=2)),
        make_ad_event(AD_IMPRESSION, seq=2, session_id=None),
        make_ad_event(AD_CLICK, at(seconds=1), seq=3, session_id=None),
        make_ad_event(AD_CLICK, campaign_id=None),
        make_ad_event(AD_CLICK, arrival_ts=at(seconds=11)),
        make_ad_event(AD_IMPRESSION, None),
        make_ad_event(None),
    ]


def json_record(event: dict, seq: int) -> dict:
    fields = {name: value for name, value in event.items() if isinstance(value, str)}
    payload = json.dumps(
        {**fields, "timestamp": event["ts"] and event["ts"].isoformat()}
    )
    return {"seq": seq, "arrival_ts": event["arrival_ts"], "payload": payload}


def test_watermark_requires_no_extra_scan(spark, log, rows_read):
    log.add(*make_edge_case_journey_events())

    def run_job(job, name):
        return job(
            spark,
            str(log.path),
            f"{log.output}/{name}",
            f"{log.checkpoint}/{name}",
            pace=Pace(drain=True),
        )

    assert collect_sorted_rows(
        run_job(sessions.window_ad_sessions, "sessions").select("event_count")
    ) == [(6,)]
    assert collect_sorted_rows(
        run_job(attribution.stream_conversions, "conversions").select("seq")
    ) == [(1,), (1,)]
    daily_totals = (
        run_job(metrics.stream_campaign_totals, "metrics")
        .where("grain = 'day'")
        .select("metric_type", "metric_value")
    )
    assert dict(collect_sorted_rows(daily_totals)) == {
        "impressions": 2,
        "clicks": 3,
        "click_to_basket": 2,
    }
    assert [
        rows_read(name) for name in ("sessions", "conversions", "metrics/totals")
    ] == [10, 2 * 10, 7]


def test_filtered_out_records_still_advance_watermark(spark, log):
    log.add(make_ad_event(AD_CLICK, seq=1))
    log.add()
    log.add(make_ad_event(None, None, arrival_ts=at(hours=1), user_id=None))

    for job in (sessions.window_ad_sessions, attribution.stream_impression_matches):
        paths = (f"{path}-{job.__name__}" for path in (log.output, log.checkpoint))
        assert job(spark, str(log.path), *paths, pace=IN_ORDER_PACE).count() == 1
    attribution.stream_conversions(spark, *log.folders, pace=IN_ORDER_PACE)
    assert read_state_store(spark, log, "value.seq", joinSide="left") == []


@pytest.mark.parametrize(
    "lookback, scans, matches", [(None, 3, {}), (DAY, 4, {"matched_clicks": 2})]
)
def test_realtime_pipeline_avoids_redundant_log_scans(
    spark, tmp_path, monkeypatch, rows_read, lookback, scans, matches
):
    log = LogFixture(tmp_path, "ad_log")
    was_cached = []
    original_append = Archive.append
    log.add(
        *(
            json_record(event, seq)
            for seq, event in enumerate(make_edge_case_journey_events())
        )
    )

    def spy_append(archive, events, batch):
        was_cached.append(events.is_cached)
        original_append(archive, events, batch)

    monkeypatch.setattr(Archive, "append", spy_append)
    totals = insights.run_realtime_insights(
        spark, *log.folders, NOON.date(), pace=Pace(drain=True), lookback=lookback
    )

    daily_totals = totals.where("grain = 'day'").select("metric_type", "metric_value")
    assert dict(collect_sorted_rows(daily_totals)) == {
        "impressions": 2,
        "clicks": 3,
        "click_to_basket": 2,
        **matches,
    }
    assert open_table(spark, f"{log.output}/archive").count() == 7
    assert (rows_read("facts"), was_cached) == (scans * 7, [False])


def test_sources_that_saturate_cores_are_each_read_once(
    spark, awkward_dir, awkward_rows, tmp_path, rows_read
):
    source_tables = ("ad_log", "ad_avro_log")
    for table in source_tables:
        log = LogFixture(tmp_path, table)
        for part in range(2):
            log.add(*awkward_rows[table][part::2])

    ingested = streams.mixed_format_intake_job(
        spark, write_tables(tmp_path, avro_schemas=awkward_rows["avro_schemas"])
    )

    assert (
        assert_matches_sql(
            ingested, awkward_dir, TWO_FORMATS_SQL["mixed_format_intake_job"]
        )
        > 0
    )
    assert rows_read("checkpoint/log") == sum(
        len(awkward_rows[table]) for table in source_tables
    )


def test_session_window_waits_for_last_on_time_event_before_eviction(spark, log):
    cutoff_ts = at(minutes=30, seconds=10)
    future_event = make_ad_event(
        AD_CLICK, at(days=5), arrival_ts=cutoff_ts, user_id="fast clock"
    )
    log.add(make_ad_event(AD_CLICK), future_event)
    log.add(make_ad_event(AD_CLICK, at(minutes=30), arrival_ts=cutoff_ts))
    log.add(make_ad_event(AD_CLICK, at(hours=1, seconds=11), user_id="later"))

    closed_sessions = sessions.window_ad_sessions(
        spark, *log.folders, pace=IN_ORDER_PACE
    )

    assert collect_sorted_rows(
        closed_sessions.select("user_id", "session_end", "click_count")
    ) == [("u", at(hours=1), 2)]
    assert read_state_store(spark, log, "key.user_id") == [("fast clock",), ("later",)]
    for _ in range(2):
        assert (
            sessions.window_ad_sessions(
                spark, *log.folders, pace=Pace(drain=True)
            ).count()
            == 3
        )
    assert read_state_store(spark, log, "key.user_id") == []


def test_drain_is_idempotent_after_crash_and_rejects_new_input(spark, log):
    log.add(make_ad_event(AD_CLICK))
    sessions.window_ad_sessions(spark, *log.folders, pace=Pace(drain=True))
    delete_last_commit(log.checkpoint)
    closed_sessions = sessions.window_ad_sessions(
        spark, *log.folders, pace=Pace(drain=True)
    )
    assert collect_sorted_rows(closed_sessions.select("session_start")) == [(NOON,)]

    log.add(make_ad_event(AD_CLICK, at(hours=1)))
    with pytest.raises(OutOfOrder, match="after it was drained"):
        sessions.window_ad_sessions(spark, *log.folders)


def test_small_batch_updates_only_affected_state_keys(spark, log):
    log.add(*(make_ad_event(AD_IMPRESSION, user_id=str(user)) for user in range(50)))
    log.add(make_ad_event(AD_IMPRESSION, user_id="7"))
    attribution.stream_impression_matches(spark, *log.folders, pace=IN_ORDER_PACE)
    assert len(read_state_store(spark, log, "key.journey")) == 50
    changed_keys = read_state_store(
        spark, log, "key.journey", readChangeFeed=True, changeStartBatchId=1
    )
    assert set(changed_keys) == {('["t","c","7","s"]',)}


def test_cart_can_arrive_before_click_and_each_click_converts_once(spark, log):
    cutoff_ts = at(minutes=30, seconds=10)
    log.add(
        make_ad_event(ADD_TO_CART, at(seconds=5)),
        make_ad_event(AD_CLICK, seq=1, user_id="slow"),
    )
    log.add(
        make_ad_event(AD_CLICK, seq=2, arrival_ts=at(seconds=10)),
        make_ad_event(AD_CLICK, cutoff_ts, user_id="never"),
    )
    log.add(
        *(
            make_ad_event(
                ADD_TO_CART, at(minutes=30), arrival_ts=cutoff_ts, user_id=user
            )
            for user in ("u", "slow")
        )
    )
    log.add(make_ad_event(AD_CLICK, at(hours=2), seq=3))

    assert collect_sorted_rows(
        attribution.stream_conversions(spark, *log.folders, pace=IN_ORDER_PACE).select(
            "seq"
        )
    ) == [(1,), (2,)]
    assert (
        read_state_store(spark, log, "value.seq", joinSide="left") == [(3,)]
        and read_state_store(spark, log, "key", joinSide="right") == []
    )


def test_click_matches_impression_that_arrives_after_it(spark, log):
    log.add(
        make_ad_event(AD_IMPRESSION, at(hours=-30), user_id="gone"),
        make_ad_event(AD_IMPRESSION, at(hours=-1)),
    )
    log.add(make_ad_event(AD_CLICK, at(seconds=1), seq=1))
    log.add(
        make_ad_event(AD_IMPRESSION, seq=2, arrival_ts=at(seconds=10)),
        make_ad_event(AD_CLICK, at(hours=1), seq=3),
    )

    matches = attribution.stream_impression_matches(
        spark, *log.folders, pace=IN_ORDER_PACE
    )

    assert collect_sorted_rows(matches.select("click_seq", "impression_seq")) == [
        (1, 2)
    ]
    ((buffered_touches,),) = read_state_store(spark, log, "value.groupState.held")
    assert np.frombuffer(buffered_touches, np.int64)[2::3].tolist() == [2, 3]


def test_journey_backlog_uses_bounded_state_entries_across_restarts(spark, log):
    users = range(1_000)
    log.add(
        *(
            make_ad_event(AD_IMPRESSION, seq=user, user_id=f"u\0{user}")
            for user in users
            if user % 3
        )
    )
    attribution.stream_impression_matches(spark, *log.folders, pace=IN_ORDER_PACE)
    assert len(read_state_store(spark, log, "partition_id")) <= 256

    log.add(
        *(
            make_ad_event(AD_CLICK, at(hours=1), seq=1_000 + user, user_id=f"u\0{user}")
            for user in users
        )
    )
    log.add(make_ad_event(AD_IMPRESSION, at(hours=25), user_id="recent"))
    matches = attribution.stream_impression_matches(
        spark, *log.folders, pace=Pace(state_groups=7)
    )

    expected = [(1_000 + user, user if user % 3 else None) for user in users]
    assert (
        collect_sorted_rows(matches.select("click_seq", "impression_seq")) == expected
    )
    assert read_state_store(spark, log, "explode(value.groupState.keys)") == [
        ('["t","c","recent","s"]',)
    ]


def test_dropped_retry_extends_deduplication_window(spark, log):
    for seq, arrival_ts in enumerate(
        [at(), at(hours=1), at(hours=2), at(hours=3, microseconds=1)]
    ):
        log.add(make_ad_event(AD_CLICK, None, seq=seq, arrival_ts=arrival_ts))
    log.add(make_ad_event(AD_IMPRESSION, at(hours=5), seq=9))

    assert collect_sorted_rows(
        intake.drop_retries(spark, *log.folders, pace=IN_ORDER_PACE).select("seq")
    ) == [(0,), (3,)]
    assert read_state_store(spark, log, "key.event_type") == [(AD_IMPRESSION,)]
    assert collect_sorted_rows(
        intake.drop_retries(spark, *log.folders, pace=Pace(drain=True)).select("seq")
    ) == [(0,), (3,), (9,)]


def test_state_partitions_scale_with_backlog_and_persist_across_restart(
    spark, log, monkeypatch
):
    monkeypatch.setattr(runner, "_RECORDS_PER_PARTITION", 20, raising=False)
    log.add(
        *(make_ad_event(AD_CLICK, seq=user, user_id=str(user)) for user in range(100))
    )
    intake.drop_retries(spark, *log.folders)
    assert len(set(read_state_store(spark, log, "partition_id"))) == 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"

    log.add(
        *(
            make_ad_event(AD_CLICK, arrival_ts=at(minutes=5), user_id=str(user))
            for user in range(100)
        )
    )
    deduplicated = intake.drop_retries(spark, *log.folders, pace=Pace(drain=True))
    assert collect_sorted_rows(deduplicated.select("seq")) == [
        (user,) for user in range(100)
    ]


def test_state_stores_do_not_preallocate_disk_space(spark, log):
    log.add(make_ad_event(AD_CLICK))
    attribution.stream_conversions(spark, *log.folders)

    local_dir = spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    manifest_stats = [path.stat() for path in Path(local_dir).rglob("MANIFEST-*")]
    assert manifest_stats and all(
        stat.st_blocks * 512 - stat.st_size < 2**20 for stat in manifest_stats
    )


def test_out_of_order_log_raises_unless_trigger_config_allows_it(spark, log):
    log.add(make_ad_event(ADD_TO_CART, at(seconds=30)))
    log.add(make_ad_event(AD_CLICK, seq=1))
    for _ in range(2):
        with pytest.raises(OutOfOrder, match="out of arrival order by 0:00:20 more"):
            attribution.stream_conversions(spark, *log.folders, pace=IN_ORDER_PACE)
    assert (
        attribution.stream_conversions(
            spark, *log.folders, pace=Pace(accept_stragglers=True)
        ).count()
        == 1
    )

    new_paths = (f"{path}-2" for path in (log.output, log.checkpoint))
    facts = attribution.stream_conversions(
        spark, str(log.path), *new_paths, pace=Pace(files_per_batch=1)
    )
    assert collect_sorted_rows(facts.select("seq")) == [(1,)]


@pytest.mark.parametrize("query", ["stream_daily_customers", "stream_tenant_limits"])
def test_sharded_counts_are_complete_or_raise_out_of_order_error(
    spark, awkward_dir, awkward_rows, log, tmp_path, query
):
    def run_job(source, job_dir):
        settings = [read_table(spark, awkward_dir, "tenant_settings")] * (
            query == "stream_tenant_limits"
        )
        job = intake.watch_tenant_limits if settings else metrics.stream_customer_counts
        return job(
            spark,
            source,
            *settings,
            f"{job_dir}/output",
            f"{job_dir}/checkpoint",
            pace=Pace(files_per_batch=2),
        )

    events = key_by_campaign(read_table(spark, awkward_dir, "ad_events"), shard_count=3)
    ShardedLog(spark, f"{tmp_path}/sharded", WEEK).append(events)
    counts = run_job(f"{tmp_path}/sharded", tmp_path / "whole")
    assert (
        assert_matches_sql(
            counts, awkward_dir, getattr(streams, f"{query.upper()}_SQL")
        )
        > 0
    )

    for shard in range(3):
        log.add(*awkward_rows["ad_events"][shard::3])
    with pytest.raises(OutOfOrder):
        run_job(str(log.path), tmp_path)


def test_ingested_log_produces_same_metrics_in_small_batches(
    spark, awkward_dir, tmp_path
):
    ingest_ad_events(read_table(spark, awkward_dir, "ad_log"), f"{tmp_path}/log")
    paths = (f"{tmp_path}/{name}" for name in ("log", "output", "checkpoint"))
    insights.run_realtime_insights(
        spark, *paths, date(2025, 5, 31), pace=Pace(files_per_batch=7, drain=True)
    )
    stored_metrics = open_table(spark, f"{tmp_path}/output/metrics").where(
        "metric_type != 'matched_clicks'"
    )
    assert (
        assert_matches_sql(
            stored_metrics.drop("last_update_id"),
            awkward_dir,
            streams.REALTIME_INSIGHTS_JOB_SQL,
        )
        > 0
    )
    assert len(list(tmp_path.glob("checkpoint/facts/stream/commits/[0-9]*"))) > 5


def test_realtime_pipeline_sizes_matching_state_from_source_backlog(spark, tmp_path):
    log = LogFixture(tmp_path, "ad_log")
    impression = {
        "tenant_id": "t",
        "campaign_id": "c",
        "session_id": "s",
        "event_type": AD_IMPRESSION,
    }
    payloads = [
        json.dumps({**impression, "user_id": str(user), "timestamp": NOON.isoformat()})
        for user in range(600)
    ]
    log.add(
        *(
            {"seq": seq, "arrival_ts": NOON, "payload": payload}
            for seq, payload in enumerate(payloads)
        )
    )

    totals = insights.run_realtime_insights(spark, *log.folders, NOON.date())

    assert collect_sorted_rows(totals.select("grain", "metric_value")) == [
        ("day", 600),
        ("hour", 600),
    ]
    checkpoint = f"{log.checkpoint}/facts/stream"
    matching_operator = (
        spark.read.load(checkpoint, "state-metadata")
        .where("operatorName = 'applyInPandasWithState'")
        .first()
    )
    state_entries = spark.read.load(
        checkpoint, "statestore", operatorId=matching_operator.operatorId
    )
    assert (
        state_entries.count() <= 256
        and state_entries.selectExpr("explode(value.groupState.keys)").count() == 600
    )


def test_only_changed_totals_are_emitted(spark, log):
    log.add(make_ad_event(AD_IMPRESSION), make_ad_event(AD_CLICK))
    metrics.stream_campaign_totals(spark, *log.folders, pace=IN_ORDER_PACE)
    log.add(make_ad_event(AD_IMPRESSION, at(hours=1)))
    metrics.stream_campaign_totals(spark, *log.folders, pace=IN_ORDER_PACE)
    changes = open_table(spark, f"{log.output}/changes").where("batch > 0")
    assert collect_sorted_rows(
        changes.select("grain", "metric_type", "metric_value")
    ) == [
        ("day", "impressions", 2),
        ("hour", "impressions", 1),
    ]


def test_daily_user_state_is_evicted_by_arrival_time_only(spark, log):
    log.add(
        make_ad_event(AD_CLICK),
        make_ad_event(AD_CLICK, at(days=9), arrival_ts=NOON, user_id="fast clock"),
    )
    log.add(make_ad_event(AD_CLICK, at(hours=1)))
    log.add(
        make_ad_event(AD_CLICK, at(hours=2), user_id="v"),
        make_ad_event(AD_CLICK, at(days=1), user_id="tomorrow"),
    )

    counts = metrics.stream_customer_counts(spark, *log.folders, pace=IN_ORDER_PACE)

    assert [
        users
        for _, users in collect_sorted_rows(counts.select("metric_date", "click_users"))
    ] == [2, 1, 1]
    assert read_state_store(spark, log, "key.user_id", operatorId=1) == [
        ("fast clock",),
        ("tomorrow",),
    ]


def test_reach_persists_across_restart(spark, log):
    for users in (range(0, 4_000), range(2_000, 6_000)):
        log.add(
            *(make_ad_event(AD_IMPRESSION, None, user_id=str(user)) for user in users)
        )
        estimates = metrics.stream_reach(spark, *log.folders)
    assert collect_sorted_rows(estimates) == [
        ("t", "c", 8_000, pytest.approx(6_000, rel=0.03))
    ]


def test_starting_position_persists_across_restart(spark, tmp_path):
    log = LogFixture(tmp_path, "shopper_log")
    record = {"stream_name": "s", "shard": 0, "partition_key": "k", "payload": "é"}
    log.add({**record, "seq": 1, "arrival_ts": at(seconds=-1)})
    assert intake.consume_stream(spark, *log.folders, "s", start=NOON).isEmpty()

    log.add({**record, "seq": 2, "arrival_ts": NOON})
    assert collect_sorted_rows(
        intake.consume_stream(spark, *log.folders, "s", start="latest")
    ) == [(0, NOON.date(), 1, 2, 2, 2)]


def test_metrics_expire_as_retention_window_advances(spark, tmp_path):
    log = LogFixture(tmp_path, "metric_updates")
    update = {
        "tenant_id": "t",
        "campaign_id": "c",
        "metric_type": "clicks",
        "metric_value": 1,
        "emitted_ts": NOON,
    }
    log.add(
        *(
            {**update, "update_id": day, "metric_date": date(2025, 5, day)}
            for day in (1, 2)
        )
    )
    assert (
        insights.apply_metric_updates(spark, *log.folders, date(2025, 5, 31)).count()
        == 2
    )
    stored_metrics = insights.apply_metric_updates(
        spark, *log.folders, date(2025, 6, 1)
    )
    assert collect_sorted_rows(stored_metrics.select("metric_date")) == [
        (date(2025, 5, 2),)
    ]


def test_job_accepts_streaming_dataframe_as_source(spark, tmp_path):
    journey = [
        make_ad_event(AD_CLICK, seq=1),
        make_ad_event(ADD_TO_CART, at(minutes=1)),
    ]
    write_avro_events(ad_events(spark, journey), f"{tmp_path}/feed")
    stream_df = read_avro_events(spark, f"{tmp_path}/feed", streaming=True)
    facts = attribution.stream_conversions(
        spark, stream_df, f"{tmp_path}/output", f"{tmp_path}/checkpoint"
    )
    assert collect_sorted_rows(facts.select("seq")) == [(1,)]


def committed_files(log):
    commits = {
        path.name for path in Path(log.checkpoint, "stream/commits").glob("[0-9]*")
    }
    lines = [
        line
        for name in commits
        for line in Path(log.output, "_spark_metadata", name).read_text().splitlines()
    ]
    return [json.loads(line)["path"] for line in lines if line.startswith("{")]


def test_running_job_reads_new_files_and_closes_sessions_by_wall_clock(spark, log):
    now = datetime.now(timezone.utc)
    trigger_config = Pace(interval=timedelta(seconds=1), wall_clock=True)
    progress_settings = sql_settings(
        spark, {"spark.sql.streaming.noDataProgressEventInterval": "1s"}
    )
    with progress_settings, ThreadPoolExecutor() as pool:
        job = pool.submit(
            sessions.window_ad_sessions, spark, *log.folders, pace=trigger_config
        )
        try:
            idle_ts = now - timedelta(minutes=40)
            active_ts = now - timedelta(minutes=20)
            log.add(
                make_ad_event(AD_CLICK, idle_ts, user_id="idle"),
                make_ad_event(AD_CLICK, active_ts, user_id="busy"),
            )
            while not any(
                pq.read_table(file).num_rows for file in committed_files(log)
            ):
                assert not job.done() and time.time() < now.timestamp() + 120
                time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job.result().select("user_id")) == [("idle",)]
    assert read_state_store(spark, log, "key.user_id") == [("busy",)]


def test_session_job_consumes_published_events(spark, tmp_path, capsys):
    payload = '{"userId":"shopper-1","eventType":"view","eventTime":%d}' % (
        NOON.timestamp() * 1000
    )
    calls = make_df(
        spark, schemas.PUBLISH_CALL, [(1, NOON, "input-event-stream", None, payload)]
    )
    publish_events(
        calls.union(calls.withColumn("stream_name", F.lit("other"))), f"{tmp_path}/log"
    )

    paths = (f"{tmp_path}/{name}" for name in ("log", "output", "checkpoint"))
    closed_sessions = sessions.track_live_sessions(
        spark, *paths, echo_rows=5, pace=Pace(drain=True)
    )

    assert collect_sorted_rows(closed_sessions.select("user_id", "view_count")) == [
        ("shopper-1", 1)
    ]
    assert "shopper-1" in capsys.readouterr().out
