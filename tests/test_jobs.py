"""Test batch job outputs and rerun behaviour."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import AD_CLICK, AD_IMPRESSION
from clickloom.functions.sharding import campaign_partition_key, shard_for_key
from clickloom.jobs import archiving, metrics, publishing
from clickloom.jobs.tables import open_table
from clickloom.operators import insights
from clickloom.runtime import sql_settings
from clickloom.sources.archive import ALL_PARTITION_COLUMNS, Archive
from clickloom.sources.folders import Folder
from clickloom.sources.metric_store import MetricStore
from clickloom.sources.tables import read_table, read_tables
from tests.compare import collect_sorted_rows
from tests.rows import NOON, make_ad_event, ad_events, at, make_df

DAY = NOON.date()


def test_publishing_appends_and_reports_rejected_calls(spark, tmp_path):
    first_batch = [
        (2, at(seconds=0), "s", None, "a"),
        (3, NOON, "", "k", "b"),
        (4, NOON, "s", "k", None),
    ]
    publishing.publish_events(
        make_df(spark, schemas.PUBLISH_CALL, first_batch), str(tmp_path)
    )
    second_batch_df = make_df(
        spark, schemas.PUBLISH_CALL, [(1, at(seconds=1), "s", "", "a")]
    )
    log_df, rejected_df = publishing.publish_events(second_batch_df, str(tmp_path))

    positions_df = publishing.with_key_positions(log_df).select(
        "seq", "partition_key", "key_position"
    )
    assert collect_sorted_rows(positions_df) == [(1, "user-1", 2), (2, "user-1", 1)]
    assert collect_sorted_rows(rejected_df.select("call_id", "reject_reason")) == [
        (3, "missing_stream"),
        (4, "missing_payload"),
    ]
    assert (
        len(
            {
                shard.name
                for shard in tmp_path.glob("period=*/slice=*/stream_name=s/shard=*")
            }
        )
        == 1
    )


def test_shard_records_are_sorted_across_files(spark, awkward_dir, tmp_path):
    with sql_settings(
        spark,
        {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.enabled": "false"},
    ):
        publishing.publish_events(
            read_table(spark, awkward_dir, "publish_calls"),
            str(tmp_path),
            shard_count=1,
        )
    files = sorted(
        tmp_path.glob(
            "period=*/slice=*/stream_name=input-event-stream/shard=0/*.parquet"
        )
    )
    sort_keys = [
        (record["arrival_ts"], record["seq"])
        for file in files
        for record in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 3 and sort_keys == sorted(sort_keys)


def test_publishing_accepts_stream_name_too_long_for_directory(spark, tmp_path):
    calls_df = make_df(
        spark,
        schemas.PUBLISH_CALL,
        [(1, NOON, "s", "k", "a"), (2, NOON, "é" * 300, "k", "b")],
    )
    log_df = publishing.publish_events(calls_df, str(tmp_path)).accepted
    assert collect_sorted_rows(log_df.select("seq", "stream_name")) == [
        (1, "s"),
        (2, "é" * 300),
    ]


def test_publishing_fails_when_log_is_not_writable(spark, tmp_path):
    (tmp_path / "file").touch()
    calls_df = make_df(spark, schemas.PUBLISH_CALL, [(1, NOON, "s", "k", "a")])
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        publishing.publish_events(calls_df, f"{tmp_path}/file/log")


def test_shards_are_balanced_and_campaign_keys_do_not_collide(spark):
    shard_counts_df = (
        spark.range(6_000).groupBy(shard_for_key(F.col("id").cast("string"), 6)).count()
    )
    assert [
        shard
        for shard, count in collect_sorted_rows(shard_counts_df)
        if 900 < count < 1_100
    ] == list(range(6))

    pairs = [
        ("a:b", "c"),
        ("a", "b:c"),
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        ("ab", "null"),
        ('a","b', None),
    ]
    keys_df = make_df(spark, "t STRING, c STRING", pairs).select(
        campaign_partition_key(F.col("t"), F.col("c"))
    )
    assert len(set(collect_sorted_rows(keys_df))) == len(pairs)


def test_accepted_and_quarantined_payloads_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "ad_log")
    result = publishing.ingest_ad_events(records_df, str(tmp_path), shard_count=5)
    assert collect_sorted_rows(
        result.combined().select("seq", "payload")
    ) == collect_sorted_rows(records_df.select("seq", "payload"))
    assert {
        shard for (shard,) in collect_sorted_rows(result.accepted.select("shard"))
    } == set(range(5))


def test_replay_merge_rewrites_only_partitions_with_new_events(
    spark, tmp_path, monkeypatch
):
    prior_event = make_ad_event(AD_CLICK, at(days=-1))
    current_event = make_ad_event(AD_CLICK)
    late_event = make_ad_event(AD_CLICK)
    replay_df = ad_events(
        spark,
        [
            prior_event,
            current_event,
            late_event,
            late_event,
            make_ad_event(AD_CLICK, None),
        ],
    )
    archiving.merge_into_archive(
        ad_events(spark, [prior_event, current_event]), str(tmp_path)
    )
    original_files = set(open_table(spark, str(tmp_path)).inputFiles())

    def fail_before_commit(folder, name, text, original_create_text=Folder.create_text):
        if not folder.path.endswith("unplaced"):
            raise InterruptedError
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", fail_before_commit)
        archiving.merge_into_archive(replay_df, str(tmp_path))
    assert open_table(spark, str(tmp_path)).count() == 2

    assert [
        row[2:]
        for row in collect_sorted_rows(
            archiving.merge_into_archive(replay_df, str(tmp_path))
        )
    ] == [(1, 0, 1), (1, 1, 2)]
    merged_files = set(open_table(spark, str(tmp_path)).inputFiles())
    assert len(merged_files) == 2 and len(merged_files & original_files) == 1

    assert [
        row[2:]
        for row in collect_sorted_rows(
            archiving.merge_into_archive(replay_df, str(tmp_path))
        )
    ] == [(1, 0, 1), (2, 0, 2)]
    assert set(open_table(spark, str(tmp_path)).inputFiles()) == merged_files
    assert collect_sorted_rows(
        open_table(spark, f"{tmp_path}/unplaced").select("reject_reason")
    ) == [("missing_time",)]


def test_archive_with_all_four_partition_levels(spark, tmp_path):
    Archive(spark, str(tmp_path), ALL_PARTITION_COLUMNS).append(
        ad_events(spark, [make_ad_event(AD_CLICK, at(hours=-5))])
    )
    archived_df = Archive(spark, str(tmp_path)).read()
    assert (
        "/tenant_id=t/dt=2025-05-10/hour=07/event_type=AD_CLICK/"
        in archived_df.inputFiles()[0]
    )
    assert collect_sorted_rows(archived_df.select(*ALL_PARTITION_COLUMNS)) == [
        ("t", DAY, "07", AD_CLICK)
    ]
    with pytest.raises(ValueError, match="Partition levels"):
        Archive(spark, str(tmp_path), ["dt"])


@pytest.fixture
def archive_with_unreadable_neighbours(spark, tmp_path):
    """Return the path of an archive with corrupt Parquet files in all but one tenant/day partition."""
    sql_injection_id = "c' OR '1'='1"
    events = [
        make_ad_event(AD_CLICK, seq=1),
        make_ad_event(AD_IMPRESSION, seq=2),
        make_ad_event(AD_CLICK, seq=3, campaign_id=sql_injection_id),
    ]
    events += [
        make_ad_event(AD_CLICK, tenant_id="other"),
        make_ad_event(AD_CLICK, at(days=2)),
        make_ad_event(AD_CLICK, at(days=-1)),
    ]
    Archive(spark, str(tmp_path / "archive")).append(ad_events(spark, events))
    for file in tmp_path.rglob("*.parquet"):
        if "tenant_id=t/dt=2025-05-10" not in str(file):
            file.write_text("not parquet")
    return str(tmp_path / "archive")


def test_tenant_export_prunes_partitions(
    spark, archive_with_unreadable_neighbours, tmp_path
):
    def run_export(name, *filters):
        return archiving.export_tenant_events(
            spark, archive_with_unreadable_neighbours, f"{tmp_path}/{name}", *filters
        )

    assert collect_sorted_rows(
        run_export("plain", "t", "c", AD_CLICK, DAY, DAY).select("seq")
    ) == [(1,)]
    assert collect_sorted_rows(
        run_export("quoted", "t", "c' OR '1'='1", None, DAY, DAY).select("seq")
    ) == [(3,)]
    for missing_tenant in ("", None):
        with pytest.raises(ValueError, match="tenant is required"):
            run_export("refused", missing_tenant)
    with pytest.raises(FileNotFoundError):
        archiving.export_tenant_events(
            spark, f"{tmp_path}/mistyped", f"{tmp_path}/nothing", "t"
        )


def test_insight_requests_prune_archive_partitions(
    spark, archive_with_unreadable_neighbours
):
    requests_df = make_df(
        spark, schemas.INSIGHT_REQUEST, [(1, "t", "c", "clicks", DAY, DAY)]
    )
    answers_df = insights.answer_from_archive(
        requests_df, open_table(spark, archive_with_unreadable_neighbours)
    )
    assert collect_sorted_rows(answers_df.select("answer")) == [(1,)]


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    store = MetricStore(spark, str(tmp_path))
    store.load(read_table(spark, awkward_dir, "recent_metrics"))
    return store


def test_backfill_overwrites_only_its_date_range_and_is_idempotent(
    spark, awkward_dir, store
):
    events_df = read_table(spark, awkward_dir, "ad_events")
    week = (date(2025, 5, 10), date(2025, 5, 16))
    in_week = F.col("metric_date").between(*week)
    rows_outside_week = collect_sorted_rows(store.read().filter(~in_week))

    changes_df = metrics.backfill_metrics(events_df, store, *week)

    recomputed_df = changes_df.filter("new_value IS NOT NULL").drop(
        "old_value", "change_kind"
    )
    assert collect_sorted_rows(
        store.read().filter(in_week).drop("last_update_id")
    ) == collect_sorted_rows(recomputed_df)
    assert collect_sorted_rows(store.read().filter(~in_week)) == rows_outside_week
    files = set(store.read().inputFiles())
    assert set(
        collect_sorted_rows(
            metrics.backfill_metrics(events_df, store, *week).select("change_kind")
        )
    ) == {("unchanged",)}
    assert set(store.read().inputFiles()) == files


def test_expiry_deletes_rows_from_disk_and_is_idempotent(spark, awkward_dir, store):
    settings_df = read_table(spark, awkward_dir, "tenant_settings")
    metrics.expire_store(store, date(2025, 5, 31), settings=settings_df)
    assert store.table.unused_folders() == []
    files = set(store.read().inputFiles())

    rerun_df = metrics.expire_store(store, date(2025, 5, 31), settings=settings_df)

    assert set(collect_sorted_rows(rerun_df.select("expired_rows"))) == {(0,)}
    assert set(store.read().inputFiles()) == files


def test_rebuilt_store_retains_only_recent_window_per_tenant(
    spark, awkward_dir, tmp_path
):
    tables = read_tables(
        spark, awkward_dir, "ad_events", "insight_requests", "tenant_settings"
    )
    metrics.build_stores_and_answer(*tables, str(tmp_path), date(2025, 5, 31))
    min_dates = dict(
        collect_sorted_rows(
            open_table(spark, f"{tmp_path}/metrics")
            .groupBy("tenant_id")
            .agg(F.min("metric_date"))
        )
    )
    assert (min_dates["retail-01"], min_dates["007"]) == (
        date(2025, 5, 15),
        date(2025, 5, 1),
    )


def test_sketch_refresh_preserves_earlier_days(spark, tmp_path):
    two_days_df = ad_events(
        spark, [make_ad_event(AD_CLICK, at(days=-1)), make_ad_event(AD_CLICK)]
    )
    metrics.refresh_customer_sketches(two_days_df, str(tmp_path))
    today_df = ad_events(
        spark, [make_ad_event(AD_CLICK, user_id=user) for user in ("u", "")]
    )
    sketches_df = metrics.refresh_customer_sketches(today_df, str(tmp_path), DAY)
    assert [
        user_count
        for _, user_count in collect_sorted_rows(
            sketches_df.select("metric_date", F.hll_sketch_estimate("sketch"))
        )
    ] == [1, 2]


def test_ask_routes_and_validates_single_request(spark, tmp_path):
    Archive(spark, f"{tmp_path}/archive").append(
        ad_events(spark, [make_ad_event(AD_CLICK), make_ad_event(AD_CLICK)])
    )
    MetricStore(spark, f"{tmp_path}/metrics").load(
        make_df(spark, schemas.METRIC, [("t", "c", DAY, "clicks", 2)])
    )
    assert collect_sorted_rows(
        metrics.ask(spark, str(tmp_path), "t", "c", "clicks")
    ) == [("recent", 2)]
    assert collect_sorted_rows(
        metrics.ask(spark, str(tmp_path), "t", "c", "clicks", end_date=DAY)
    ) == [("historical", 1)]
    with pytest.raises(ValueError, match="unknown_metric"):
        metrics.ask(spark, str(tmp_path), "t", "c", "likes")
