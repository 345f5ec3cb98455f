"""Attribute clicks to impressions and add-to-cart events to clicks.

A journey is one user's interactions with one campaign in one session. A click converts when an
add-to-cart event in the same journey falls in (click, click + window]. The product need not match, no
impression is required, and events with a null id or timestamp never match.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    ATTRIBUTION_WINDOW,
    CAMPAIGN_KEY,
    JOURNEY_KEY,
)
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.functions.sketches import approx_quantiles
from clickloom.functions.times import MINUTE, floor_div, micros
from clickloom.operators.joins import (
    flag_followed_by,
    asof_join_forward,
    asof_join_backward,
    time_sort_key,
    with_tenant_setting,
)
from clickloom.operators.ordering import SlicedOrder


def filter_campaign_events(events: DataFrame, event_type: str) -> DataFrame:
    """Return the events of the given type that have a non-null tenant, campaign and timestamp."""
    return events.filter(is_event_type(event_type) & all_not_null(*CAMPAIGN_KEY, "ts"))


def flag_converted_clicks(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return every campaign click with a `converted` flag."""
    carts = events.filter(is_event_type(ADD_TO_CART))
    return flag_followed_by(
        filter_campaign_events(events, AD_CLICK),
        carts,
        JOURNEY_KEY,
        window,
        "converted",
    )


def match_impressions(
    events: DataFrame, lookback: timedelta | None = None
) -> DataFrame:
    """Return every click with the latest preceding impression in its journey, within `lookback` if given."""
    impression = F.col("impression")
    if lookback is not None:
        impression = F.when(
            F.unix_micros("ts") - F.unix_micros("impression.ts") <= micros(lookback),
            impression,
        )
    ad_events = events.filter(is_event_type(AD_IMPRESSION, AD_CLICK))
    return asof_join_backward(
        ad_events,
        JOURNEY_KEY,
        is_event_type(AD_CLICK),
        impression=F.struct("ts", "seq"),
    ).select(
        F.col("seq").alias("click_seq"),
        *CAMPAIGN_KEY,
        F.col("ts").alias("click_ts"),
        impression["seq"].alias("impression_seq"),
        impression["ts"].alias("impression_ts"),
    )


def match_carts(events: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Return the clicks that convert within their tenant's window, with their first cart event and cart count.

    Events are scanned in reverse time order. Each click is exploded into two rows, one at each end of its
    window, and its cart count is the difference between the running counts at those rows.
    """
    is_click = is_event_type(AD_CLICK)
    ts_us = F.unix_micros("ts")
    window_end = ts_us + F.col("attribution_minutes").cast("long") * micros(MINUTE)
    is_window_end = F.col("at_end")
    carts_after = F.coalesce("carts_after", F.lit(0))
    timeline = (
        events.filter(
            is_event_type(AD_CLICK, ADD_TO_CART) & all_not_null(*JOURNEY_KEY, "ts")
        )
        .transform(
            with_tenant_setting,
            settings,
            "attribution_minutes",
            ATTRIBUTION_WINDOW // MINUTE,
        )
        .withColumn(
            "at_end",
            F.explode(F.when(is_click, F.lit([False, True])).otherwise(F.lit([False]))),
        )
        .withColumn(
            "tick",
            time_sort_key(
                -F.when(is_window_end, window_end).otherwise(ts_us), ~is_click
            ),
        )
    )
    running_stats = SlicedOrder.of(timeline, JOURNEY_KEY, "tick", "seq").running(
        timeline,
        carts_after=(F.sum, (~is_click).cast("long")),
        next_cart=(F.min, F.when(~is_click, F.struct("ts", "seq"))),
    )
    return (
        running_stats.filter(is_click)
        .groupBy(
            F.col("seq").alias("click_seq"),
            *CAMPAIGN_KEY,
            F.col("ts").alias("click_ts"),
            F.col("attribution_minutes").alias("window_minutes"),
        )
        .agg(
            F.max(F.when(~is_window_end, F.col("next_cart.seq"))).alias("cart_seq"),
            F.max(F.when(~is_window_end, F.col("next_cart.ts"))).alias("cart_ts"),
            F.sum(F.when(is_window_end, -carts_after).otherwise(carts_after)).alias(
                "cart_count"
            ),
        )
        .filter(F.col("cart_count") > 0)
    )


def compute_basket_delays(events: DataFrame) -> DataFrame:
    """Return every campaign click with `delay_us`, the time to its journey's next cart event, or null if there is none."""
    journey_events = events.filter(
        is_event_type(AD_CLICK, ADD_TO_CART) & all_not_null(*CAMPAIGN_KEY, "ts")
    )
    clicks = asof_join_forward(
        journey_events, JOURNEY_KEY, is_event_type(AD_CLICK), cart_ts=F.col("ts")
    )
    return clicks.withColumn("delay_us", F.unix_micros("cart_ts") - F.unix_micros("ts"))


def compute_window_sensitivity(
    events: DataFrame, window_minutes: Sequence[int] = (1, 5, 30, 120, 1440)
) -> DataFrame:
    """Count converted clicks and users per campaign for each attribution window."""

    def count_conversions(minutes: int) -> Column:
        converted = F.count_if(F.col("delay_us") <= micros(minutes * MINUTE))
        return F.struct(
            F.lit(minutes).alias("window_minutes"), converted.alias("converted")
        )

    return (
        compute_basket_delays(events)
        .groupBy(*CAMPAIGN_KEY, "user_id")
        .agg(
            F.count("*").alias("clicks"),
            F.array(*map(count_conversions, window_minutes)).alias("outcomes"),
        )
        .select(*CAMPAIGN_KEY, "clicks", F.inline("outcomes"))
        .groupBy(*CAMPAIGN_KEY, "window_minutes")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum("converted").alias("converted_clicks"),
            F.count_if(F.col("converted") > 0).alias("converted_users"),
        )
    )


def estimate_basket_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of the click-to-cart delay per campaign, without applying an attribution window."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    return (
        compute_basket_delays(events)
        .filter(all_not_null("delay_us"))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("delay_count"),
            *approx_quantiles(floor_div("delay_us", 1000), quantiles),
        )
    )


def compute_funnel(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Count the journeys per campaign that reach each funnel stage in order: impression, click, add-to-cart."""
    funnel_events = filter_campaign_events(events, AD_IMPRESSION).unionByName(
        flag_converted_clicks(events, window), allowMissingColumns=True
    )
    first_seen = F.col("first_seen")
    return (
        funnel_events.filter(all_not_null(*JOURNEY_KEY))
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.min(F.when(is_event_type(AD_IMPRESSION), F.col("ts"))).alias(
                "first_seen"
            ),
            F.max(F.when(is_event_type(AD_CLICK), F.col("ts"))).alias("last_click"),
            F.max(F.when(F.col("converted"), F.col("ts"))).alias("last_conversion"),
        )
        .filter(first_seen.isNotNull())
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("seen"),
            F.count_if(F.col("last_click") > first_seen).alias("clicked"),
            F.count_if(F.col("last_conversion") > first_seen).alias("basketed"),
        )
        .withColumn("click_rate", F.try_divide("clicked", "seen"))
        .withColumn("basket_rate", F.try_divide("basketed", "clicked"))
    )
