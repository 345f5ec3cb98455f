"""Report tests with hand-computed results for events on, and one microsecond from, each boundary."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from clickloom import schemas
from clickloom.domain import AD_CLICK, AD_IMPRESSION, ADD_TO_CART, PRODUCT_VIEW
from clickloom.operators import (
    attribution,
    audience,
    metric_reports,
    metrics,
    revenue,
    routing,
    sessions,
)
from clickloom.operators.scan_cost import scan_costs
from tests.compare import collect_sorted_rows
from tests.rows import NOON, make_ad_event, ad_events, at, make_df

TICK = timedelta(microseconds=1)
SATURDAY = NOON.date()


def day(offset: int) -> date:
    return SATURDAY + timedelta(days=offset)


def cart_event(ts, amount, **fields):
    return make_ad_event(ADD_TO_CART, ts, amount=amount and Decimal(amount), **fields)


def make_recent_metrics(spark, *rows):
    """Build a recent metrics DataFrame from (campaign, day offset, value[, metric type]) tuples."""
    metric_rows = [
        ("t", campaign, day(offset), *(metric or ["clicks"]), value)
        for campaign, offset, value, *metric in rows
    ]
    return make_df(spark, schemas.METRIC, metric_rows)


def test_cart_is_attributed_once_with_inclusive_window_end(spark):
    clicks = [
        make_ad_event(AD_CLICK, product_id="p"),
        make_ad_event(AD_CLICK, product_id=None),
    ]
    carts = [
        cart_event(NOON, 1),
        cart_event(NOON + TICK, 2, product_id="p"),
        cart_event(at(minutes=30), -8),
        cart_event(at(minutes=1), None),
    ]
    carts += [
        cart_event(at(minutes=30) + TICK, 16),
        cart_event(at(minutes=1), 32, session_id="other"),
    ]
    events = ad_events(spark, clicks + carts)
    assert collect_sorted_rows(revenue.compute_daily_revenue(events)) == [
        ("t", "c", SATURDAY, 3, -6, 2)
    ]

    spend_lines = [
        (1, "c", 3),
        (1, "c", 3),
        (2, "c", 1),
        (3, "credit", -5),
        (4, None, 9),
        (5, "free", None),
    ]
    spend = make_df(
        spark,
        schemas.SPEND_LINE,
        [
            (line_id, "t", campaign, None, amount and Decimal(amount))
            for line_id, campaign, amount in spend_lines
        ],
    )
    assert collect_sorted_rows(revenue.compute_roas(events, spend)) == [
        ("t", "c", -6, 4, -1.5),
        ("t", "credit", 0, -5, None),
        ("t", "free", 0, 0, None),
    ]


def test_last_click_attribution_uses_seven_day_lookback_and_breaks_ties_by_highest_seq(
    spark,
):
    clicks = [
        make_ad_event(AD_CLICK, seq=1),
        make_ad_event(AD_CLICK, seq=2, campaign_id="d"),
    ]
    clicks.append(make_ad_event(AD_CLICK, at(hours=1), campaign_id=None))
    carts = [
        cart_event(NOON, 1, seq=5),
        cart_event(at(days=1), 1, seq=6),
        cart_event(at(days=7), 1, seq=7, session_id=None),
    ]
    attributed = revenue.attribute_last_click(
        ad_events(spark, [*clicks, *carts, cart_event(at(days=7) + TICK, 1, seq=8)])
    )
    assert collect_sorted_rows(attributed.drop("tenant_id", "amount")) == [
        (5, None, None, None),
        (6, 2, "d", True),
        (7, 2, "d", False),
        (8, None, None, None),
    ]


def test_multi_touch_attribution_splits_credit_equally_within_seven_day_lookback(spark):
    touches = [
        make_ad_event(AD_IMPRESSION, at(days=-7)),
        make_ad_event(AD_CLICK, at(days=-1), campaign_id="d"),
    ]
    touches += [
        make_ad_event(AD_CLICK, NOON - TICK, campaign_id="d"),
        make_ad_event(AD_IMPRESSION, campaign_id="at once"),
    ]
    touches.append(make_ad_event(AD_CLICK, at(days=-7) - TICK, campaign_id="too early"))
    carts = [
        cart_event(NOON, 9),
        cart_event(at(days=7), None),
        cart_event(at(days=9), 5),
    ]
    shares = revenue.attribute_multi_touch(ad_events(spark, touches + carts))
    assert collect_sorted_rows(shares) == [
        ("t", "at once", 1, 0),
        ("t", "c", pytest.approx(1 / 3), pytest.approx(3)),
        ("t", "d", pytest.approx(2 / 3), pytest.approx(6)),
    ]


def test_view_through_excludes_carts_with_click_in_previous_24_hours(spark):
    touches_by_user = {
        "edge": [(AD_IMPRESSION, at(days=-1))],
        "stale": [(AD_IMPRESSION, at(days=-1) - TICK)],
        "clicked": [(AD_CLICK, at(days=-1)), (AD_IMPRESSION, at(hours=-1))],
        "clicked outside": [
            (AD_CLICK, at(days=-1) - TICK),
            (AD_IMPRESSION, at(hours=-1)),
            (AD_CLICK, NOON),
        ],
    }
    events = [
        make_ad_event(*touch, user_id=user, product_id="p")
        for user, touches in touches_by_user.items()
        for touch in touches
    ]
    events += [
        cart_event(NOON, 2**n, user_id=user, product_id="p", campaign_id=None)
        for n, user in enumerate(touches_by_user)
    ]
    events.append(cart_event(NOON, 100, user_id="edge", product_id="other"))
    assert collect_sorted_rows(
        revenue.attribute_view_through(ad_events(spark, events))
    ) == [("t", "c", 2, 2, 9)]


def test_rolling_reach_drops_users_last_seen_before_the_window(spark):
    impressions = [("a", 0), ("a", 0), ("b", 6), ("c", 7), ("b", 29), ("d", 30)]
    reach = audience.compute_rolling_reach(
        ad_events(
            spark,
            [
                make_ad_event(AD_IMPRESSION, at(days=offset), user_id=user)
                for user, offset in impressions
            ],
        )
    )
    assert [row[2:] for row in collect_sorted_rows(reach)] == [
        (day(0), 1, 1, 1, 1, 1),
        (day(6), 1, 1, 2, 2, 2),
        (day(7), 1, 1, 2, 3, 3),
        (day(29), 0, 1, 1, 3, 3),
        (day(30), 1, 1, 2, 3, 4),
    ]


def test_top_frequency_bucket_reports_uncapped_impressions(spark):
    events = [
        make_ad_event(AD_IMPRESSION, None, user_id=str(frequency))
        for frequency in (9, 10, 12)
        for _ in range(frequency)
    ]
    events += [
        make_ad_event(AD_CLICK, user_id=user) for user in ("12", "12", "never saw it")
    ]
    buckets = audience.compute_frequency_distribution(ad_events(spark, events))
    assert [row[2:] for row in collect_sorted_rows(buckets)] == [
        (9, 1, 9, 0),
        (10, 2, 22, 1),
    ]


def test_cohort_retention_ignores_events_before_first_click(spark):
    monday = at(hours=36)
    events = [
        cart_event(NOON - TICK, 1),
        make_ad_event(AD_CLICK),
        make_ad_event(PRODUCT_VIEW, monday),
    ]
    events.append(cart_event(NOON, 1, user_id="no click"))
    events += [
        make_ad_event(AD_CLICK, monday - TICK, user_id="v", campaign_id=None),
        cart_event(monday - TICK, 1, user_id="v"),
    ]
    assert collect_sorted_rows(
        audience.compute_cohort_retention(ad_events(spark, events))
    ) == [
        ("t", day(-5), 0, 2, 2, 1, 1.0),
        ("t", day(-5), 1, 2, 1, 0, 0.5),
    ]


def test_click_burst_requires_ten_clicks_in_under_a_minute(spark):
    tenth_click_ts = {"fast": at(seconds=60) - TICK, "slow": at(seconds=60)}
    events = [
        make_ad_event(AD_CLICK, ts, user_id=user)
        for user, last_ts in tenth_click_ts.items()
        for ts in [*[NOON] * 9, last_ts]
    ]
    events.append(make_ad_event(AD_CLICK, at(hours=1), user_id="fast", campaign_id="d"))
    assert collect_sorted_rows(
        audience.detect_click_bursts(ad_events(spark, events))
    ) == [("t", "fast", 10, tenth_click_ts["fast"], 1, 11, 2)]


def test_series_and_period_date_ranges_are_inclusive(spark):
    rows = [
        ("c", 1, 1),
        ("c", 0, 2),
        ("c", -6, 4),
        ("c", -7, 8),
        ("c", -29, 16),
        ("c", -30, 32),
    ]
    recent_metrics = make_recent_metrics(
        spark, *rows, ("c", 0, None, "click_to_basket")
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            metric_reports.compute_period_totals(recent_metrics, SATURDAY)
        )
    ] == [
        (1, 0, 2, 0),
        (7, 0, 6, 0),
        (30, 0, 30, 0),
    ]
    series = metric_reports.get_metric_series(recent_metrics, day(-6), SATURDAY)
    assert collect_sorted_rows(series.select("series_position", "metric_value")) == [
        (1, None),
        (2, 2),
        (3, 4),
    ]


def test_leaderboard_breaks_ties_by_code_point_and_keeps_previous_rank_outside_top_n(
    spark,
):
    earlier_rows = [("a", -13, 1), ("B", -14, 9), ("x", -7, 2), ("y", -7, 2)]
    recent_metrics = make_recent_metrics(
        spark, ("a", 0, 5), ("B", -6, 5), ("y", 0, 1), *earlier_rows
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            metric_reports.build_leaderboard(recent_metrics, SATURDAY, top=2)
        )
    ] == [
        (1, "B", 5, 0, None),
        (2, "a", 5, 1, 3),
    ]


def test_anomalies_differ_from_median_by_more_than_a_factor_of_three(spark):
    clicks_by_day = {**dict.fromkeys(range(7), 10), 7: 30, 8: 31, 10: 4, 11: 3}
    anomalies = metric_reports.detect_anomalies(
        make_recent_metrics(spark, *(("c", *row) for row in clicks_by_day.items()))
    )
    assert collect_sorted_rows(
        anomalies.drop("tenant_id", "campaign_id", "metric_type")
    ) == [
        (day(8), 31, 10, "spike"),
        (day(9), 0, 10, "drop"),
        (day(11), 3, 10, "drop"),
    ]


def test_deltas_are_ordered_by_update_id_and_skip_unchanged_values(spark):
    totals = [(4, 2), (1, 5), (3, 7), (1, 5), (2, 5)]
    rows = [
        (update_id, at(hours=-update_id), "t", "c", SATURDAY, "clicks", total)
        for update_id, total in totals
    ]
    updates = make_df(spark, schemas.METRIC_UPDATE, rows)
    assert collect_sorted_rows(
        metric_reports.compute_update_deltas(updates).select("update_id", "delta")
    ) == [(1, 5), (3, 2), (4, -5)]


def test_funnel_requires_strictly_ordered_steps(spark):
    journeys = {
        "whole": (1, 2),
        "at once": (0, 1),
        "no basket": (1, 1),
        "too slow": (1, 1_802),
    }
    events = [
        make_ad_event(event_type, at(seconds=seconds), user_id=user)
        for user, offsets in journeys.items()
        for event_type, seconds in zip(
            (AD_IMPRESSION, AD_CLICK, ADD_TO_CART), (0, *offsets)
        )
    ]
    assert collect_sorted_rows(
        attribution.compute_funnel(ad_events(spark, events))
    ) == [("t", "c", 4, 3, 1, 0.75, 1 / 3)]


def test_session_splits_one_microsecond_after_inactivity_gap(spark):
    events = [
        make_ad_event(AD_CLICK),
        make_ad_event(None, at(minutes=30), campaign_id="d"),
        cart_event(at(hours=1) + TICK, 1),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            sessions.sessionize_ad_events(ad_events(spark, events))
        )
    ] == [
        (NOON, at(hours=1), 2, 0, 1, 0, 0, 2),
        (at(hours=1) + TICK, at(minutes=90) + TICK, 1, 0, 0, 0, 1, 1),
    ]


def test_conversion_is_counted_in_click_hour(spark):
    midnight = at(hours=12)
    events = [
        make_ad_event(AD_CLICK),
        make_ad_event(AD_CLICK, midnight - TICK),
        make_ad_event(AD_CLICK, midnight),
        cart_event(midnight, 1),
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            metrics.compute_hourly_counts(
                metrics.build_metric_facts(ad_events(spark, events))
            )
        )
    ] == [
        (day(0), 12, "clicks", 1, 1),
        (day(0), 23, "click_to_basket", 1, 1),
        (day(0), 23, "clicks", 1, 2),
        (day(1), 0, "clicks", 1, 1),
    ]


def test_realtime_conversion_requires_on_time_click_and_cart(spark):
    events = [
        make_ad_event(AD_IMPRESSION, arrival_ts=at(seconds=10) + delay)
        for delay in (timedelta(0), TICK)
    ]
    events += [
        make_ad_event(AD_CLICK),
        cart_event(at(seconds=1), 1, arrival_ts=at(minutes=1)),
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            metrics.compute_lateness_undercount(ad_events(spark, events))
        )
    ] == [
        ("click_to_basket", 1, 0, 1),
        ("impressions", 2, 1, 1),
    ]


def test_request_validation_returns_first_matching_reject_reason(spark):
    cases = [
        (("", " ", "other", day(1), day(0)), 0, "missing_tenant"),
        (("t", " ", "other", None, None), None, "empty_campaign"),
        (("t", "\t", "Clicks", day(1), day(0)), 0, "unknown_metric"),
        (("t", "c", "clicks", day(1), day(0)), 0, "reversed_range"),
        (("t", "c", "clicks", day(0), day(7)), 8, "range_too_long"),
        (("t", "c", "clicks", day(0), day(6)), 7, None),
        (("t", "c", "clicks", None, day(99)), None, None),
        (("T", "c", "clicks", day(0), day(7)), 8, None),
    ]
    requests = make_df(
        spark,
        schemas.INSIGHT_REQUEST,
        [(request_id, *case[0]) for request_id, case in enumerate(cases)],
    )
    validated = routing.validate_insight_requests(
        requests, make_df(spark, schemas.TENANT_SETTINGS, [("t", None, None, 7, None)])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            validated.select("request_id", "range_days", "reject_reason")
        )
    ] == [case[1:] for case in cases]


def test_scan_is_over_budget_only_above_five_percent_of_archive(spark):
    events = [
        make_ad_event(AD_CLICK),
        make_ad_event(AD_CLICK, at(hours=1) - TICK, campaign_id="d"),
        cart_event(at(days=1), 1),
    ]
    events += [make_ad_event(None, tenant_id="rival") for _ in range(37)]
    events += [
        make_ad_event(AD_CLICK, None),
        make_ad_event(AD_CLICK, tenant_id=""),
    ] * 20
    request_params = [
        ("clicks", None, None),
        ("click_to_basket", day(0), day(1)),
        ("click_to_basket", day(1), None),
    ]
    request_params += [("clicks", day(1), day(-1)), ("other", None, None)]
    requests = make_df(
        spark,
        schemas.INSIGHT_REQUEST,
        [
            (request_id, "t", None, *params)
            for request_id, params in enumerate(request_params)
        ],
    )
    assert [
        row[-3:]
        for row in collect_sorted_rows(scan_costs(requests, ad_events(spark, events)))
    ] == [
        (1, 2, False),
        (2, 3, True),
        (1, 1, False),
        (0, 0, False),
        (0, 0, False),
    ]
