"""Sessionize events by inactivity gap.

A gap equal to the timeout does not split a session, and a session's end includes the timeout.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.domain import EVENT_COUNTERS, SESSION_GAP, SESSION_KEY
from clickloom.functions.events import is_action, is_event_type, all_not_null
from clickloom.functions.times import floor_div, micros, to_millis, saturating_add
from clickloom.operators.joins import repeat_rows
from clickloom.operators.ordering import AggregateFn, SlicedOrder
from clickloom.runtime import materialize

SUMMARY_COLUMNS = (
    "user_id",
    "session_start",
    "session_end",
    "view_count",
    "click_count",
)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, **measures: AggregateFn
) -> DataFrame:
    """Merge overlapping or touching spans per key and aggregate their `measures`.

    A span runs from `session_start` to `session_end`, both BIGINT, and is at least `gap` long. It
    can represent one event or a whole session, so this function both builds and extends sessions.

    Spans that start in the same time bucket of length `gap` always overlap, so they are
    pre-aggregated before the shuffle. The window then processes one row per bucket: under 18,000
    a year for a 30-minute gap, regardless of how many events the key has.
    """
    agg_exprs = [
        F.max("session_end").alias("session_end"),
        *(fn(name).alias(name) for name, fn in measures.items()),
    ]
    start = F.col("session_start")
    buckets = spans.groupBy(*keys, floor_div("session_start", gap)).agg(
        F.min(start).alias("session_start"), *agg_exprs
    )

    key_window = Window.partitionBy(*reversed(keys)).orderBy(start)
    previous_max_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.max("_opening").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn(
            "_opening", F.when(F.coalesce(start > previous_max_end, F.lit(True)), start)
        )
        .withColumn("session_start", merged_start)
        .groupBy(*keys, "session_start")
        .agg(*agg_exprs)
    )


def build_shopper_spans(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Build a single-event span for each shopper event with a user and an event time, regardless of type."""
    return events.filter(all_not_null("user_id", "event_time")).withColumns(
        {
            "session_start": F.col("event_time"),
            "session_end": saturating_add("event_time", to_millis(gap)),
            "event_count": F.lit(1).cast("long"),
            "view_count": is_action("view").cast("long"),
            "click_count": is_action("click").cast("long"),
        }
    )


def sessionize_shopper_events(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build event-time sessions per user, with event, view and click counts."""
    spans = build_shopper_spans(events, gap)
    return merge_spans(
        spans,
        ["user_id"],
        to_millis(gap),
        event_count=F.sum,
        view_count=F.sum,
        click_count=F.sum,
    )


def to_session_summaries(
    sessions: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS
) -> DataFrame:
    """Project sessions to the output schema, casting view and click counts to 32-bit integers."""
    counters = {name: F.col(name).cast("int") for name in ("view_count", "click_count")}
    return sessions.withColumns(counters).select(*columns)


def build_arrival_spans(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Convert shopper events to the single-event spans that `sessionize_by_arrival` merges."""
    return build_shopper_spans(events, gap).select(
        *SUMMARY_COLUMNS, "arrival_ts", "seq"
    )


def sessionize_by_arrival(spans: DataFrame) -> DataFrame:
    """Build sessions in arrival order, as a streaming consumer would, numbered per user in `session_no`.

    Spans are ordered by `arrival_ts`, then `seq`. Each one overwrites its user's deadline with its
    own `session_end`, even if that is earlier, and starts a new session if it arrives after the
    previous deadline. A session takes the start of its first span and the end of its last. Rows
    are shuffled only once, except for hot keys.
    """
    arrival_ms = F.unix_millis("arrival_ts")
    start_flag = F.coalesce(arrival_ms > F.col("deadline"), F.lit(True)).cast("long")

    def sessionize(df: DataFrame, order: SlicedOrder) -> DataFrame:
        deduplicated = _merge_duplicate_spans(
            df if order.cuts else df.repartition("user_id"), arrival_ms
        )
        flagged = order.previous(deduplicated, "session_end", "deadline").withColumn(
            "opens", start_flag
        )
        # A sliced running aggregate reads its input twice, so materialize to avoid recomputing the lag.
        return (
            order.running(
                materialize(flagged) if order.cuts else flagged,
                opened=(F.sum, F.col("opens")),
            )
            .groupBy(
                "user_id",
                (F.coalesce("opened", F.lit(0)) + F.col("opens")).alias("session_no"),
            )
            .agg(
                F.min(F.struct("arrival_ts", "seq", "session_start")).alias("first"),
                F.max_by("session_end", F.struct("arrival", "seq")).alias(
                    "session_end"
                ),
                F.sum("view_count").alias("view_count"),
                F.sum("click_count").alias("click_count"),
            )
            .select(
                "user_id",
                "session_no",
                "first.*",
                "session_end",
                "view_count",
                "click_count",
            )
        )

    spans = spans.withColumn("arrival", F.unix_micros("arrival_ts"))
    return (
        SlicedOrder.of(spans, ["user_id"], "arrival", "seq")
        .then_by("copy")
        .apart(spans, sessionize)
    )


def _merge_duplicate_spans(spans: DataFrame, arrival_ms: Column) -> DataFrame:
    """Merge redelivered duplicates into one row, summing their counts, so the sort order has no ties.

    Duplicates that arrive after their own deadline each start a session, so they are numbered instead.
    """
    is_expired = arrival_ms > F.col("session_end")
    copy_count = F.col("count")
    weight = F.when(is_expired, 1).otherwise(copy_count)
    counters = {name: F.col(name) * weight for name in ("view_count", "click_count")}
    deduplicated = spans.groupBy(*spans.columns).count().withColumns(counters)
    return repeat_rows(
        deduplicated, F.when(is_expired, copy_count).otherwise(1), "copy"
    )


def event_count_exprs() -> list[Column]:
    """Return aggregate expressions that count ad events by type."""
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for name, event_type in EVENT_COUNTERS.items()
    ]


def sessionize_ad_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group ad events into session windows per tenant, user and session id, with event and campaign counts.

    Distinct campaign counts are not additive across partial sessions, so each event is labelled
    with its session start before aggregation.
    """
    time = F.col("time")
    new_session_start = F.when(
        F.coalesce(time - F.col("previous") > micros(gap), F.lit(True)), time
    )

    def sessionize(df: DataFrame, order: SlicedOrder) -> DataFrame:
        flagged = order.running(df, previous=(F.max, time)).withColumn(
            "opening", new_session_start
        )
        return (
            order.running(flagged, opened=(F.max, F.col("opening")))
            .groupBy(
                *SESSION_KEY,
                F.timestamp_micros(F.coalesce("opening", "opened")).alias(
                    "session_start"
                ),
            )
            .agg(
                F.timestamp_micros(F.max(time) + micros(gap)).alias("session_end"),
                F.count("*").alias("event_count"),
                *event_count_exprs(),
                F.count_distinct("campaign_id").alias("campaign_count"),
            )
        )

    valid_events = events.filter(all_not_null(*SESSION_KEY, "ts")).withColumn(
        "time", F.unix_micros("ts")
    )
    return SlicedOrder.of(valid_events, SESSION_KEY, "time", "seq").apart(
        valid_events, sessionize
    )
