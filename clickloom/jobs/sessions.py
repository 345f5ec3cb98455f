"""Maintain the session table with incremental batch loads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.domain import SESSION_GAP
from clickloom.functions.times import WEEK, utc_midnight, utc_week
from clickloom.operators.sessions import to_session_summaries
from clickloom.sources.session_store import SessionStore
from clickloom.sources.versioned import Batch

# A batch number encodes its last record: arrival time in epoch microseconds, with `seq` in the low 64 bits.
_WRITER_ID = "weekly-load"
_SEQ_RANGE_SIZE = 2**64


def load_sessions_by_week(
    events: DataFrame,
    sessions_dir: str,
    gap: timedelta = SESSION_GAP,
    before: date | None = None,
) -> DataFrame:
    """Merge shopper events into the session table, one UTC week of arrivals at a time, oldest first.

    The table stores a high-water mark, so a run skips records that are already loaded and can resume
    mid-week. Pass `before` to exclude weeks that end after the start of that day. Returns the
    session table, with `last_load` set to the Monday of each session's latest arrival week.
    """
    store = SessionStore(events.sparkSession, sessions_dir, gap)
    arrival = F.col("arrival_ts")
    if (high_water_mark := store.table.last_number(_WRITER_ID)) >= 0:
        arrival_micros, seq = divmod(high_water_mark, _SEQ_RANGE_SIZE)
        since = F.timestamp_micros(F.lit(arrival_micros))
        events = events.filter(
            (arrival >= since)
            & ((arrival > since) | (F.col("seq") > seq - _SEQ_RANGE_SIZE // 2))
        )
    last_record_by_week = events.groupBy(utc_week("arrival_ts")).agg(
        F.max(F.struct(F.unix_micros(arrival), "seq"))
    )
    for week_start, (arrival_micros, seq) in sorted(last_record_by_week.collect()):
        if before is None or week_start + WEEK <= before:
            week_events = events.filter(
                (arrival >= utc_midnight(week_start))
                & (arrival < utc_midnight(week_start + WEEK))
            )
            store.merge(
                week_events,
                Batch(
                    _WRITER_ID,
                    arrival_micros * _SEQ_RANGE_SIZE + seq + _SEQ_RANGE_SIZE // 2,
                ),
            )
    columns = (
        "user_id",
        "session_start",
        "session_end",
        "event_count",
        "view_count",
        "click_count",
        "last_load",
    )
    return to_session_summaries(
        store.read().withColumn("last_load", utc_week("last_arrival")), columns
    )
