"""Streaming sessionization jobs."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import ALLOWED_LATENESS, DEFAULT_STREAM, SESSION_GAP, SESSION_KEY
from clickloom.functions.events import is_on_time, all_not_null
from clickloom.functions.times import interval
from clickloom.operators.decoding import accepted, decode_shopper_records, rejected
from clickloom.operators.sessions import (
    SUMMARY_COLUMNS,
    build_arrival_spans,
    to_session_summaries,
    event_count_exprs,
)
from clickloom.sources.session_store import SessionStore
from clickloom.sources.versioned import Batch, VersionedTable
from clickloom.streaming.runner import (
    EARLIEST,
    LAST_TIMER,
    Consumer,
    Pace,
    Source,
    run_queries,
    run_to_table,
)
from clickloom.streaming.state import StateUpdate, with_keyed_state

_LIVE_SUMMARY_SCHEMA = "user_id STRING, first_seq BIGINT, session_start BIGINT, session_end BIGINT, view_count INT, click_count INT"


def summarize_sessions(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    stream_name: str = DEFAULT_STREAM,
    start: str | datetime = EARLIEST,
    gap: timedelta = SESSION_GAP,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update and return a table of event-time session summaries from the shopper log.

    Late events are never dropped: each event extends and merges the stored sessions it overlaps.
    Writes the `sessions` table, and a `quarantine` table of invalid payloads with their rejection reason.
    """
    store = SessionStore(spark, f"{output_dir}/sessions", gap)
    quarantine = VersionedTable(
        spark, f"{output_dir}/quarantine", schemas.QUARANTINED_RECORD
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine.append(rejected(batch_df), batch)
        store.add(accepted(batch_df), batch)

    consumer = Consumer(spark, log, schemas.LOG_RECORD, checkpoint_dir, pace)
    records = consumer.subscribe(stream_name, start).select(
        "seq", "arrival_ts", "payload"
    )
    run_queries(consumer.handling(records, write_batch, decode_shopper_records))
    return to_session_summaries(store.read())


def track_live_sessions(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    stream_name: str = DEFAULT_STREAM,
    start: str | datetime = EARLIEST,
    gap: timedelta = SESSION_GAP,
    echo_rows: int = 0,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each user's events in arrival order, and append a summary when a session times out.

    Per-user state holds the open session and any events buffered until the watermark fixes their order.
    Each event resets its user's timeout, and an event arriving after the timeout starts a new session,
    so summaries are never updated. Invalid payloads are skipped. Up to `echo_rows` summaries per
    batch are also printed. Returns the table.
    """
    summary_table = VersionedTable(spark, output_dir, _LIVE_SUMMARY_SCHEMA)

    def write_summaries(batch_df: DataFrame, batch: Batch) -> None:
        summary_table.append(batch_df, batch)
        if echo_rows:
            batch_df.show(echo_rows, truncate=False)

    consumer = Consumer(spark, log, schemas.LOG_RECORD, checkpoint_dir, pace)
    spans = build_arrival_spans(
        accepted(decode_shopper_records(consumer.subscribe(stream_name, start))), gap
    )
    spans = spans.select(
        "arrival_ts",
        F.unix_micros("arrival_ts").alias("arrival"),
        "seq",
        *SUMMARY_COLUMNS,
    )
    closed_sessions = with_keyed_state(
        consumer,
        spans,
        "user_id",
        _close_expired_sessions,
        summary_table.schema.names[1:],
    )
    run_queries(consumer.updating(closed_sessions, write_summaries, "append"))
    return summary_table.read()


def _close_expired_sessions(spans: np.ndarray, watermark: float) -> StateUpdate:
    """Merge spans up to the watermark into sessions and emit the closed ones. Sessions use the span column layout."""
    user_col = 0
    arrival_col = 1
    seq_col = 2
    end_col = 4
    count_cols = slice(5, None)
    spans = spans[
        np.lexsort((spans[:, seq_col], spans[:, arrival_col], spans[:, user_col]))
    ]
    is_ready = spans[:, arrival_col] <= watermark * 1000
    ready_spans = spans[is_ready]
    pending_spans = spans[~is_ready]
    is_session_start = np.diff(ready_spans[:, user_col], prepend=-1) != 0
    is_session_start[1:] |= (
        ready_spans[1:, arrival_col] // 1000 > ready_spans[:-1, end_col]
    )

    sessions = ready_spans[is_session_start]
    sessions[:, end_col] = ready_spans[np.roll(is_session_start, -1), end_col]
    sessions[:, count_cols] = np.add.reduceat(
        ready_spans[:, count_cols], np.flatnonzero(is_session_start)
    )
    is_open = (np.diff(sessions[:, user_col], append=-1) != 0) & (
        sessions[:, end_col] >= watermark
    )
    state_rows = np.concatenate((sessions[is_open], pending_spans))
    timeout_ms = np.maximum(
        state_rows[:, end_col], state_rows[:, arrival_col] // 1000
    ).min(initial=LAST_TIMER)
    return StateUpdate(
        np.delete(sessions[~is_open], arrival_col, axis=1), state_rows, timeout_ms
    )


def window_ad_sessions(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each session window of on-time ad events to a table when it closes, and return the table."""
    consumer = Consumer(spark, log, schemas.AD_EVENT, checkpoint_dir, pace)
    return run_to_table(
        consumer, stream_session_windows(consumer, gap, lateness), output_dir
    )


def stream_session_windows(
    consumer: Consumer, gap: timedelta, lateness: timedelta
) -> DataFrame:
    """Return a stream of session windows over on-time ad events with no nulls in the session key."""
    events = consumer.records.select(*SESSION_KEY, "arrival_ts", "ts", "event_type")
    windows = (
        consumer.watermarked(
            events,
            "ts",
            lateness,
            where=all_not_null(*SESSION_KEY) & is_on_time(lateness),
        )
        .groupBy(*SESSION_KEY, F.session_window("ts", interval(gap)))
        .agg(F.count("*").alias("event_count"), *event_count_exprs())
    )
    bounds = (
        F.col("session_window")[bound].alias(f"session_{bound}")
        for bound in ("start", "end")
    )
    return windows.select(
        *SESSION_KEY, *bounds, *windows.drop(*SESSION_KEY, "session_window").columns
    )
