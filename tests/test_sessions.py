"""Session boundary tests with hand-computed results."""

from datetime import date, timedelta

import pytest

from clickloom import schemas
from clickloom.domain import AD_CLICK, AD_IMPRESSION, ADD_TO_CART, PRODUCT_VIEW
from clickloom.functions.times import as_utc
from clickloom.jobs.sessions import load_sessions_by_week
from clickloom.jobs.tables import open_table
from clickloom.operators import session_reports, sessions
from clickloom.plans.sessions import (
    SESSION_SUMMARY_INCREMENTAL_SQL,
    SESSION_TOP_PATHS_SQL,
)
from clickloom.sources import session_store
from clickloom.sources.session_store import SessionStore
from clickloom.sources.tables import read_table
from clickloom.sources.versioned import Batch
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.rows import make_ad_event, ad_events, at, make_df

GAP, HOUR, DAY = 1_800_000, 3_600_000, 86_400_000


def shopper_events(spark, rows):
    """Build shopper events from (user, type, event time, arrival time) tuples, with times in epoch milliseconds."""
    arrival_times = [
        as_utc("1970-01-01") + timedelta(milliseconds=row[3]) for row in rows
    ]
    return make_df(
        spark,
        schemas.SHOPPER_EVENT,
        [(seq, arrival_times[seq], 0, *row[:3]) for seq, row in enumerate(rows)],
    )


@pytest.fixture
def boundary_events(spark):
    return shopper_events(
        spark,
        [
            ("mixed", "view", 0, 0),
            ("mixed", "CLICK", 60_000, 60_000),
            ("mixed", "purchase", 120_000, 120_000),
            ("gaps", "view", 0, 0),
            ("gaps", "view", GAP, GAP),
            ("gaps", "click", 2 * GAP + 1, 2 * GAP + 1),
            ("uncounted", "AD_CLICK", 0, 0),
            ("uncounted", None, 1_000, 1_000),
            ("swapped", "view", 9_000, 9_000),
            ("swapped", "click", 4_000, 10_000),
        ],
    )


IN_ORDER_SESSIONS = [
    ("gaps", 0, 2 * GAP, 2, 0),
    ("gaps", 2 * GAP + 1, 3 * GAP + 1, 0, 1),
    ("mixed", 0, GAP + 120_000, 1, 1),
    ("uncounted", 0, GAP + 1_000, 0, 0),
]


def test_event_time_sessions(boundary_events):
    result = sessions.to_session_summaries(
        sessions.sessionize_shopper_events(boundary_events)
    )
    assert collect_sorted_rows(result) == sorted(
        [*IN_ORDER_SESSIONS, ("swapped", 4_000, GAP + 9_000, 1, 1)]
    )


def test_out_of_order_event_moves_arrival_session_end_earlier(boundary_events):
    result = sessions.to_session_summaries(
        sessions.sessionize_by_arrival(sessions.build_arrival_spans(boundary_events))
    )
    assert collect_sorted_rows(result) == sorted(
        [*IN_ORDER_SESSIONS, ("swapped", 9_000, GAP + 4_000, 1, 1)]
    )


def test_each_duplicate_of_expired_event_opens_new_session(spark):
    events = shopper_events(
        spark, [("u", "view", DAY, DAY), ("u", "click", 0, DAY + 1)]
    )
    result = sessions.sessionize_by_arrival(
        sessions.build_arrival_spans(events.union(events).union(events))
    )
    assert collect_sorted_rows(
        result.select(
            "session_no", "session_start", "session_end", "view_count", "click_count"
        )
    ) == [
        (1, DAY, GAP, 3, 1),
        (2, 0, GAP, 0, 1),
        (3, 0, GAP, 0, 1),
    ]


def test_extreme_event_times_do_not_overflow(spark, tmp_path):
    min_long, max_long = -(2**63), 2**63 - 1
    store = SessionStore(spark, str(tmp_path))
    event_times = [min_long, -GAP - 1, -1, GAP, max_long]
    store.merge(
        shopper_events(spark, [("u", "view", ts, 0) for ts in event_times]),
        Batch("load", 0),
    )
    assert collect_sorted_rows(store.read().select("session_start", "session_end")) == [
        (min_long, min_long + GAP),
        (-GAP - 1, GAP - 1),
        (GAP, 2 * GAP),
        (max_long, max_long),
    ]


def test_late_event_merges_stored_sessions_without_rewriting_other_partitions(
    spark, tmp_path
):
    store = SessionStore(spark, str(tmp_path))
    three_day_views = [("u", "view", ts, 0) for ts in range(2 * GAP, 3 * DAY, GAP)]
    store.merge(
        shopper_events(
            spark, [("u", "view", 0, 0), *three_day_views, ("v", "view", 9 * DAY, 0)]
        ),
        Batch("load", 0),
    )
    unaffected_files = store.table.read({("9",)}).inputFiles()

    late_event = shopper_events(spark, [("u", "click", GAP, 0)])
    store.merge(late_event, Batch("load", 1))
    store.merge(late_event, Batch("load", 1))

    assert collect_sorted_rows(sessions.to_session_summaries(store.read())) == [
        ("u", 0, 3 * DAY, len(three_day_views) + 1, 1),
        ("v", 9 * DAY, 9 * DAY + GAP, 1, 0),
    ]
    assert store.table.read({("9",)}).inputFiles() == unaffected_files


def test_weekly_load_resumes_without_reloading_weeks(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "shopper_events")
    partial = load_sessions_by_week(events, str(tmp_path), before=date(2025, 5, 16))
    assert max(collect_sorted_rows(partial.select("last_load"))) == (date(2025, 4, 28),)
    assert_matches_sql(
        load_sessions_by_week(events, str(tmp_path)),
        awkward_dir,
        SESSION_SUMMARY_INCREMENTAL_SQL,
    )


def test_midweek_load_then_full_load_matches_single_pass(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "shopper_events")
    assert not load_sessions_by_week(
        events.orderBy("arrival_ts", "seq").limit(60), str(tmp_path)
    ).isEmpty()
    assert_matches_sql(
        load_sessions_by_week(events, str(tmp_path)),
        awkward_dir,
        SESSION_SUMMARY_INCREMENTAL_SQL,
    )


def test_small_batches_are_append_only_until_compaction(spark, tmp_path, monkeypatch):
    def make_batch(*event_times):
        return make_df(
            spark,
            schemas.SHOPPER_EVENT,
            [{"user_id": "u", "event_time": ts} for ts in event_times],
        )

    monkeypatch.setattr(session_store, "_MAX_PIECE_WRITES", 1)
    store = SessionStore(spark, str(tmp_path))
    store.add(make_batch(*range(0, 3 * DAY + 1, GAP), 9 * DAY), Batch("w", 0))
    initial_files = set(store.table.read().inputFiles())
    for batch_id, ts in enumerate([-2 * GAP, -GAP, 9 * DAY + 1], start=1):
        assert initial_files <= set(store.table.read().inputFiles())
        store.add(make_batch(ts), Batch("w", batch_id))
        assert open_table(spark, str(tmp_path)).count() == (3 if batch_id == 1 else 2)
    stored = store.table.read().select("session_start", "session_end")
    assert collect_sorted_rows(stored) == [
        (-2 * GAP, 3 * DAY + GAP),
        (9 * DAY, 9 * DAY + 1 + GAP),
    ]


def test_peak_concurrency_includes_hours_without_new_sessions_and_treats_end_as_exclusive(
    spark,
):
    spans = [
        (0, 3 * HOUR),
        (10, 20),
        (20, 30),
        (5 * HOUR + 1, 6 * HOUR),
        (6 * HOUR, 6 * HOUR + 1),
    ]
    peaks = session_reports.compute_hourly_peak_concurrency(
        make_df(spark, "session_start BIGINT, session_end BIGINT", spans)
    )
    assert [
        (start.hour, opened, peak) for start, opened, peak in collect_sorted_rows(peaks)
    ] == [
        (0, 3, 2),
        (1, 0, 1),
        (2, 0, 1),
        (5, 1, 1),
        (6, 1, 1),
    ]


def test_gap_sensitivity_without_events_is_all_zeros(spark):
    report = session_reports.compute_gap_sensitivity(shopper_events(spark, []), [5, 30])
    assert collect_sorted_rows(report) == [(5, 0, 0, 0, 0), (30, 0, 0, 0, 0)]


def test_top_paths_ranks_long_and_short_paths_consistently(spark, awkward_dir):
    paths = session_reports.get_top_paths(
        read_table(spark, awkward_dir, "ad_events"), short_steps=5
    )
    assert_matches_sql(paths, awkward_dir, SESSION_TOP_PATHS_SQL)


def test_frequent_long_path_outranks_short_paths(spark):
    event_types = {
        "I": AD_IMPRESSION,
        "C": AD_CLICK,
        "V": PRODUCT_VIEW,
        "B": ADD_TO_CART,
    }
    journeys = ["IICVB", "ICCVB", "ICVBB", "I", "II", "V", "VBVBVB"]
    events = [
        make_ad_event(event_types[code], at(seconds=step), session_id=str(session_id))
        for session_id, journey in enumerate(journeys)
        for step, code in enumerate(journey)
    ]
    paths = session_reports.get_top_paths(
        ad_events(spark, events), top=2, short_steps=2
    )
    assert collect_sorted_rows(paths) == [
        ("t", 1, "ICVB", 3, 3 / 7),
        ("t", 2, "I", 2, 2 / 7),
    ]
