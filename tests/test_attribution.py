"""Test attribution, metrics and insight requests against hand-computed results for one campaign."""

from datetime import date, timedelta

import pytest

from clickloom import schemas
from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    METRIC_TYPES,
    PRODUCT_VIEW,
)
from clickloom.operators import attribution, insights, metrics, routing
from tests.compare import collect_sorted_rows
from tests.rows import make_ad_event, ad_events, at, make_df

FIRST_DAY = date(2025, 5, 10)
SECOND_DAY = date(2025, 5, 11)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        make_ad_event(AD_IMPRESSION, at(minutes=0), seq=1),
        make_ad_event(AD_IMPRESSION, at(minutes=2), seq=2),
        make_ad_event(AD_CLICK, at(minutes=3), seq=3),
        make_ad_event(AD_CLICK, at(minutes=5), seq=4),
        make_ad_event(ADD_TO_CART, at(minutes=10), seq=5),
        # A cart event exactly at the end of the attribution window converts a click with no impression.
        make_ad_event(AD_CLICK, at(minutes=60), seq=6, user_id="bound"),
        make_ad_event(ADD_TO_CART, at(minutes=90), seq=7, user_id="bound"),
        # No conversion for cart events at the click's timestamp, past the window, or in another campaign or session.
        make_ad_event(AD_CLICK, at(minutes=120), seq=8, user_id="never"),
        make_ad_event(ADD_TO_CART, at(minutes=120), seq=9, user_id="never"),
        make_ad_event(
            ADD_TO_CART, at(minutes=150, microseconds=1), seq=10, user_id="never"
        ),
        make_ad_event(
            ADD_TO_CART, at(minutes=125), seq=11, user_id="never", campaign_id="other"
        ),
        make_ad_event(
            ADD_TO_CART, at(minutes=126), seq=12, user_id="never", session_id="other"
        ),
        # The first user returns in a new session and converts across midnight.
        make_ad_event(AD_CLICK, at(hours=35, minutes=55), seq=13, session_id="later"),
        make_ad_event(ADD_TO_CART, at(hours=36, minutes=5), seq=14, session_id="later"),
        make_ad_event(AD_CLICK, at(minutes=4), seq=15, tenant_id="u"),
        make_ad_event(PRODUCT_VIEW, at(minutes=6), seq=16, campaign_id=None),
    ]
    return ad_events(spark, rows)


def test_clicks_match_their_latest_impression(events):
    matches_df = attribution.match_impressions(events).select(
        "click_seq", "impression_seq"
    )
    assert collect_sorted_rows(matches_df) == [
        (3, 2),
        (4, 2),
        (6, None),
        (8, None),
        (13, None),
        (15, None),
    ]


def test_lookback_boundary_is_inclusive(events):
    matches_df = attribution.match_impressions(events, timedelta(minutes=1)).filter(
        "impression_seq IS NOT NULL"
    )
    assert collect_sorted_rows(matches_df.select("click_seq")) == [(3,)]


def test_clicks_match_their_first_cart_event(events):
    matches_df = attribution.match_carts(events).select(
        "click_seq", "cart_seq", "cart_count"
    )
    assert collect_sorted_rows(matches_df) == [
        (3, 5, 1),
        (4, 5, 1),
        (6, 7, 1),
        (13, 14, 1),
    ]


def test_conversions_are_attributed_to_click_date(events):
    assert collect_sorted_rows(
        metrics.compute_daily_counts(metrics.build_metric_facts(events))
    ) == [
        ("t", "c", FIRST_DAY, "click_to_basket", 3),
        ("t", "c", FIRST_DAY, "clicks", 4),
        ("t", "c", FIRST_DAY, "impressions", 2),
        ("t", "c", SECOND_DAY, "click_to_basket", 1),
        ("t", "c", SECOND_DAY, "clicks", 1),
        ("u", "c", FIRST_DAY, "clicks", 1),
    ]


@pytest.mark.parametrize(
    ("age_in_days", "route", "answers"),
    [(30, "recent", (2, 5, 4)), (31, "historical", (1, 3, 2))],
)
def test_recent_store_counts_events_and_archive_counts_distinct_customers(
    spark, events, age_in_days, route, answers
):
    request_rows = [
        (request_id, "t", "c", metric, FIRST_DAY, SECOND_DAY)
        for request_id, metric in enumerate(METRIC_TYPES)
    ]
    requests_df = make_df(spark, schemas.INSIGHT_REQUEST, request_rows)
    daily_counts_df = metrics.compute_daily_counts(metrics.build_metric_facts(events))
    result_df = insights.answer_requests(
        requests_df, daily_counts_df, events, SECOND_DAY + timedelta(days=age_in_days)
    )
    assert collect_sorted_rows(result_df.select("request_id", "route", "answer")) == [
        (request_id, route, answer) for request_id, answer in enumerate(answers)
    ]


def test_handles_min_and_max_date_bounds(spark, events):
    request_rows = [
        (0, "t", "c", "clicks", date.min, date.max),
        (1, "t", "c", "clicks", date.max, date.min),
    ]
    result_df = insights.answer_from_archive(
        make_df(spark, schemas.INSIGHT_REQUEST, request_rows), events
    )
    assert collect_sorted_rows(result_df.select("request_id", "answer")) == [
        (0, 3),
        (1, 0),
    ]


def test_compare_routes_applies_both_routing_rules(spark):
    cases = {
        (date(2025, 7, 10), None): ("recent", "recent", 0),
        (date(2025, 7, 1), date(2025, 7, 1)): ("recent", "recent", 0),
        (date(2025, 6, 30), date(2025, 6, 30)): ("historical", "historical", 0),
        (date(2025, 7, 20), date(2025, 8, 5)): ("recent", "recent", 0),
        (date(2025, 6, 21), date(2025, 7, 15)): ("recent", "historical", 10),
        (None, None): ("recent", "historical", None),
    }
    requests_df = make_df(
        spark,
        schemas.INSIGHT_REQUEST,
        [
            (request_id, "t", "c", "clicks", *date_range)
            for request_id, date_range in enumerate(cases)
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            routing.compare_routes(requests_df, date(2025, 7, 31))
        )
    ] == list(cases.values())
