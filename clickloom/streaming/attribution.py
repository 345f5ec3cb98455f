"""Streaming attribution of ad events. Events that exceed the allowed lateness are excluded."""

from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    ALLOWED_LATENESS,
    ATTRIBUTION_WINDOW,
    CAMPAIGN_KEY,
    CLICK_TO_BASKET,
    CLICKS,
    FACT_TYPES,
    IMPRESSIONS,
    JOURNEY_KEY,
)
from clickloom.functions.events import is_on_time, is_event_type, all_not_null
from clickloom.functions.times import DAY, floor_div, micros
from clickloom.streaming.runner import LAST_TIMER, Consumer, Pace, Source, run_to_table
from clickloom.streaming.state import StateUpdate, with_keyed_state

_JOURNEY_EVENT_COLUMNS = ("seq", "arrival_ts", *JOURNEY_KEY, "ts", "event_type")


def stream_conversions(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    window: timedelta = ATTRIBUTION_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append one click-to-basket fact per converted click to a table, and return the table."""
    consumer = Consumer(spark, log, schemas.AD_EVENT, checkpoint_dir, pace)
    facts = _with_fact_type(
        stream_converted_clicks(consumer, window, lateness), CLICK_TO_BASKET
    )
    return run_to_table(
        consumer, facts.to(StructType.fromDDL(schemas.FACT)), output_dir
    )


def stream_impression_matches(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    lookback: timedelta = DAY,
    lateness: timedelta = ALLOWED_LATENESS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each click with its latest impression within `lookback`, once the watermark makes the match final."""
    consumer = Consumer(spark, log, schemas.AD_EVENT, checkpoint_dir, pace)
    clicks = matched_clicks(consumer, lookback, lateness)
    matches = clicks.selectExpr(
        "seq AS click_seq",
        *CAMPAIGN_KEY,
        "ts AS click_ts",
        "impression_seq",
        "impression_ts",
    )
    return run_to_table(consumer, matches, output_dir)


def build_fact_stream(
    consumer: Consumer,
    window: timedelta,
    lateness: timedelta,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Build the stream of all campaign facts as `schemas.LIVE_FACT`.

    Downstream consumers track progress with `clock_ts`: no subsequent fact is older than it by more
    than `window` plus `lateness`. If `lookback` is set, clicks are buffered for impression matching.
    Buffered clicks lag all other facts, so in that case only they set `clock_ts`.
    """
    if lookback is None:
        touches = _filter_on_time_events(consumer, lateness, AD_IMPRESSION, AD_CLICK)
        clock_ts = F.col("arrival_ts")
    else:
        touches = matched_clicks(consumer, lookback, lateness, with_impressions=True)
        clock_ts = F.when(F.col("arrival_ts").isNull(), F.col("ts"))
    fact_type = F.when(is_event_type(AD_IMPRESSION), FACT_TYPES[IMPRESSIONS]).otherwise(
        FACT_TYPES[CLICKS]
    )
    conversions = _with_fact_type(
        stream_converted_clicks(consumer, window, lateness), CLICK_TO_BASKET
    )
    facts = touches.withColumn("fact_type", fact_type).unionByName(
        conversions, allowMissingColumns=True
    )
    return (
        facts.filter(all_not_null(*CAMPAIGN_KEY))
        .withColumn("clock_ts", clock_ts)
        .to(StructType.fromDDL(schemas.LIVE_FACT))
    )


def stream_converted_clicks(
    consumer: Consumer, window: timedelta, lateness: timedelta
) -> DataFrame:
    """Emit each click as soon as its journey has an add-to-cart event in (click, click + window].

    Uses a stream-stream semi join on the journey key and a time bucket. Bucketing splits up
    long-running journeys and limits each click to the cart events of two windows. The watermark
    evicts both sides from the join state.
    """
    is_eligible = _is_on_time_event(lateness, AD_CLICK, ADD_TO_CART) & all_not_null(
        *JOURNEY_KEY
    )
    journey_events = consumer.watermarked(
        consumer.records.select(*_JOURNEY_EVENT_COLUMNS),
        "ts",
        lateness,
        where=is_eligible,
    )
    time_bucket = floor_div("unix_micros(ts)", micros(window))
    clicks = journey_events.filter(is_event_type(AD_CLICK)).withColumn(
        "slot", time_bucket
    )
    carts = journey_events.filter(is_event_type(ADD_TO_CART)).select(
        *JOURNEY_KEY,
        "ts",
        F.explode(F.array(time_bucket, time_bucket - 1)).alias("slot"),
    )
    join_conditions = [
        *(f"click.{name} = cart.{name}" for name in (*JOURNEY_KEY, "slot")),
        "cart.ts > click.ts",
        f"cart.ts <= click.ts + INTERVAL {micros(window)} MICROSECONDS",
    ]
    return (
        clicks.alias("click")
        .join(carts.alias("cart"), F.expr(" AND ".join(join_conditions)), "left_semi")
        .drop("slot")
    )


def matched_clicks(
    consumer: Consumer,
    lookback: timedelta,
    lateness: timedelta,
    with_impressions: bool = False,
) -> DataFrame:
    """Return the click stream with `impression_seq` and `impression_ts`. Buffered clicks have a null `arrival_ts`.

    If `with_impressions` is set, impressions pass through too, in the same scan as the unbuffered clicks.
    """
    touches = _filter_on_time_events(consumer, lateness, AD_IMPRESSION, AD_CLICK)
    is_eligible = _is_on_time_event(lateness, AD_IMPRESSION, AD_CLICK) & all_not_null(
        *JOURNEY_KEY
    )
    keyed_events = consumer.records.select(
        F.when(is_eligible, F.to_json(F.array(*JOURNEY_KEY))).alias("journey"),
        "arrival_ts",
        F.unix_micros("ts").alias("time"),
        is_event_type(AD_IMPRESSION).cast("long").alias("is_impression"),
        "seq",
    )
    update_state = partial(
        _finalize_matches, lookback=micros(lookback), lateness=micros(lateness)
    )
    output_cols = ["time", "seq", "seen_time", "seen_seq"]
    finalized_clicks = with_keyed_state(
        consumer,
        keyed_events,
        "journey",
        update_state,
        output_cols,
        where=all_not_null("journey"),
    )
    journey_key = F.from_json("journey", "ARRAY<STRING>")
    is_matched = F.col("seen_time") < F.col("time")
    enriched_clicks = finalized_clicks.select(
        "seq",
        *(journey_key[i].alias(name) for i, name in enumerate(JOURNEY_KEY)),
        F.timestamp_micros("time").alias("ts"),
        F.when(is_matched, F.col("seen_seq")).alias("impression_seq"),
        F.when(is_matched, F.timestamp_micros("seen_time")).alias("impression_ts"),
    )
    is_passthrough = is_event_type(AD_CLICK) & ~all_not_null(*JOURNEY_KEY)
    if with_impressions:
        is_passthrough |= is_event_type(AD_IMPRESSION)
    return enriched_clicks.unionByName(
        touches.filter(is_passthrough), allowMissingColumns=True
    )


def _finalize_matches(
    touches: np.ndarray, watermark: float, lookback: int, lateness: int
) -> StateUpdate:
    """Emit impression matches for clicks at or before the cutoff, which is the watermark minus `lateness`.

    The state retains events after the cutoff, plus each journey's last finalized impression while it
    is within `lookback` of the cutoff. A click with no impression is matched to itself as a sentinel.
    """
    touches = touches[np.lexsort(touches.T[::-1])]
    journey = touches[:, 0]
    event_time = touches[:, 1]
    is_impression = touches[:, 2] == 1
    seq = touches[:, 3]
    row_idx = np.arange(len(touches))
    cutoff = watermark * 1000 - lateness
    is_final = event_time <= cutoff
    last_impression_idx = np.maximum.accumulate(
        np.where(is_impression & is_final, row_idx, -1)
    )
    match_idx = np.where(
        (last_impression_idx >= 0)
        & (journey[last_impression_idx] == journey)
        & (event_time[last_impression_idx] >= event_time - lookback),
        last_impression_idx,
        row_idx,
    )

    output_rows = np.column_stack(
        (journey, event_time, seq, event_time[match_idx], seq[match_idx])
    )[is_final & ~is_impression]
    journey_end_idx = np.searchsorted(journey, journey, "right") - 1
    keep_in_state = ~is_final | (
        (row_idx == last_impression_idx[journey_end_idx])
        & (event_time + lookback > cutoff)
    )
    timeouts_ms = event_time // 1000 + (lateness + lookback * is_impression) // 1000
    return StateUpdate(
        output_rows,
        touches[keep_in_state],
        timeouts_ms[keep_in_state].min(initial=LAST_TIMER),
    )


def _filter_on_time_events(
    consumer: Consumer, lateness: timedelta, *event_types: str
) -> DataFrame:
    return consumer.records.filter(_is_on_time_event(lateness, *event_types)).select(
        *_JOURNEY_EVENT_COLUMNS
    )


def _is_on_time_event(lateness: timedelta, *event_types: str) -> Column:
    return is_event_type(*event_types) & is_on_time(lateness)


def _with_fact_type(events: DataFrame, metric_type: str) -> DataFrame:
    return events.withColumn("fact_type", F.lit(FACT_TYPES[metric_type]))
