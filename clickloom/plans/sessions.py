"""Queries for sessionization and session reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.jobs.sessions import load_sessions_by_week
from clickloom.operators import session_reports, sessions
from clickloom.plans.shared_sql import (
    ad_sessions_cte,
    arrival_sessions_cte,
    shopper_sessions_cte,
)
from clickloom.runtime import new_workspace_path
from clickloom.sources.tables import read_table


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's site events by event time with a 30-minute gap, counting views and clicks."""
    events = read_table(spark, data_dir, "events").select(
        F.col("user_id").cast("string"),
        "event_type",
        F.unix_millis("ts").alias("event_time"),
    )
    return sessions.to_session_summaries(sessions.sessionize_shopper_events(events))


SESSION_SUMMARY_SQL = f"""
WITH timed AS (
    SELECT user_id::VARCHAR AS user_id, event_type, epoch_us(ts) // 1000 AS event_time, ts AS arrival_ts FROM events),
{shopper_sessions_cte("timed")}
SELECT user_id, session_start, session_end, view_count, click_count FROM sessions
"""


def session_summary_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events in arrival order to reproduce the output of a streaming consumer."""
    summaries = sessions.sessionize_by_arrival(
        sessions.build_arrival_spans(read_table(spark, data_dir, "shopper_events"))
    )
    return sessions.to_session_summaries(
        summaries, ("user_id", "session_no", *sessions.SUMMARY_COLUMNS[1:])
    )


SESSION_SUMMARY_BY_ARRIVAL_SQL = f"""
WITH {arrival_sessions_cte("shopper_events")}
SELECT * EXCLUDE (first_seq) FROM sessions
"""


def session_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session table from weekly incremental loads, extending and merging sessions as late events arrive."""
    return load_sessions_by_week(
        read_table(spark, data_dir, "shopper_events"),
        new_workspace_path(spark, "sessions"),
    )


SESSION_SUMMARY_INCREMENTAL_SQL = f"""
WITH {shopper_sessions_cte("shopper_events")}
SELECT * EXCLUDE (last_arrival), date_trunc('week', last_arrival)::DATE AS last_load FROM sessions
"""


def ad_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ad events into session windows per tenant, user and session ID, with counts by event type."""
    return sessions.sessionize_ad_events(read_table(spark, data_dir, "ad_events"))


AD_SESSIONS_SQL = f"WITH {ad_sessions_cte('ad_events')} FROM sessions"


def session_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session, user and bounce counts and session duration statistics."""
    return session_reports.compute_daily_engagement(
        read_table(spark, data_dir, "shopper_events")
    )


SESSION_DAILY_ENGAGEMENT_SQL = f"""
WITH {shopper_sessions_cte("shopper_events")},
lengths AS (SELECT *, session_end - session_start - 1800000 AS active_ms FROM sessions)
SELECT epoch_ms(session_start)::DATE AS session_date, count(*) AS session_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (event_count = 1) AS bounce_count, count(*) FILTER (click_count > 0) AS click_sessions,
       avg(active_ms) AS mean_active_ms, list(active_ms ORDER BY active_ms)[(count(*) + 1) // 2] AS median_active_ms
FROM lengths GROUP BY 1
"""


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations across inactivity timeouts from 5 minutes to 2 hours."""
    return session_reports.compute_gap_sensitivity(
        read_table(spark, data_dir, "shopper_events")
    )


SESSION_GAP_SENSITIVITY_SQL = """
WITH gaps AS (SELECT unnest([5, 15, 30, 60, 120]) AS gap_minutes),
flagged AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS idle
    FROM shopper_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (idle > gap_minutes * 60000)
              OVER (PARTITION BY gap_minutes, user_id ORDER BY event_time) AS session_no
    FROM flagged, gaps),
sessions AS (
    SELECT gap_minutes, count(*) AS events, max(event_time) - min(event_time) AS active_ms
    FROM numbered GROUP BY gap_minutes, user_id, session_no)
SELECT gap_minutes, count(events) AS session_count, count(*) FILTER (events = 1) AS bounce_count,
       coalesce(sum(active_ms), 0)::BIGINT AS total_active_ms, coalesce(max(events), 0) AS max_events
FROM gaps LEFT JOIN sessions USING (gap_minutes) GROUP BY ALL
"""


def open_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour to measure active users and the session job's state size."""
    return session_reports.compute_hourly_peak_concurrency(
        sessions.sessionize_shopper_events(
            read_table(spark, data_dir, "shopper_events")
        )
    )


OPEN_SESSIONS_PEAK_SQL = f"""
WITH {shopper_sessions_cte("shopper_events")},
covered AS (
    SELECT *, unnest(generate_series(session_start // 3600000, (session_end - 1) // 3600000)) * 3600000 AS hour_ms
    FROM sessions),
instants AS (SELECT DISTINCT hour_ms, greatest(hour_ms, session_start) AS instant FROM covered),
levels AS (
    SELECT hour_ms, count(*) FILTER (session_start = instant) AS opened, count(*) AS level
    FROM instants JOIN covered USING (hour_ms)
    WHERE session_start <= instant AND instant < session_end GROUP BY hour_ms, instant)
SELECT epoch_ms(hour_ms)::TIMESTAMPTZ AS hour_start, sum(opened)::BIGINT AS opened, max(level) AS peak_open
FROM levels GROUP BY ALL
"""


def session_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's 20 most common session paths of impression, click, view and add-to-cart events."""
    return session_reports.get_top_paths(read_table(spark, data_dir, "ad_events"))


SESSION_TOP_PATHS_SQL = """
WITH lettered AS (
    SELECT *, CASE event_type WHEN 'AD_IMPRESSION' THEN 'I' WHEN 'AD_CLICK' THEN 'C'
                              WHEN 'PRODUCT_VIEW' THEN 'V' WHEN 'ADD_TO_CART' THEN 'B' END AS letter
    FROM ad_events WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL),
steps AS (
    FROM lettered WHERE letter IS NOT NULL
    QUALIFY letter IS DISTINCT FROM lag(letter) OVER (PARTITION BY tenant_id, user_id, session_id ORDER BY ts, seq)),
paths AS (
    SELECT tenant_id, string_agg(letter, '' ORDER BY ts, seq) AS path
    FROM steps GROUP BY tenant_id, user_id, session_id)
SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, path) AS path_rank, path,
       count(*) AS session_count, count(*) / sum(count(*)) OVER (PARTITION BY tenant_id) AS session_share
FROM paths GROUP BY tenant_id, path QUALIFY path_rank <= 20
"""
