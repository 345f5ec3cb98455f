"""Plans for the streaming jobs, each replaying a full table as its input stream."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.domain import CAMPAIGN_KEY, JOURNEY_KEY
from clickloom.functions.times import utc_midnight, utc_date
from clickloom.jobs.archiving import summarize_archive
from clickloom.operators.decoding import AD_TEXT_FIELDS
from clickloom.plans.dates import BULK_PERIOD, TODAY
from clickloom.plans.shared_sql import (
    AD_RECORDS_CTE,
    ON_TIME_SQL,
    SHOPPER_RECORDS_CTE,
    ad_sessions_cte,
    arrival_sessions_cte,
    facts_cte,
    same_journey_sql,
    shopper_sessions_cte,
)
from clickloom.runtime import new_workspace_path
from clickloom.sources.tables import read_table, table_path
from clickloom.streaming import attribution, insights, intake, metrics, sessions
from clickloom.streaming.runner import Pace

TO_THE_END = Pace(drain=True)
_LEAST_FILES_PER_BATCH = 20

_TIMELY = f"timely AS (FROM ad_events WHERE {ON_TIME_SQL})"
_SUBSCRIBED = f"{SHOPPER_RECORDS_CTE}, subscribed AS (FROM shopper_records WHERE stream_name = 'input-event-stream')"


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return unique output and checkpoint directory paths for one run."""
    workspace = new_workspace_path(spark, label)
    return f"{workspace}/output", f"{workspace}/checkpoint"


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shopper log and maintain one summary per 30-minute session, including late events."""
    job_dirs = _folders(spark, "session_summary_job")
    log_path = table_path(data_dir, "shopper_log")
    return sessions.summarize_sessions(spark, log_path, *job_dirs)


SESSION_SUMMARY_JOB_SQL = f"""
WITH {_SUBSCRIBED}, {shopper_sessions_cte("subscribed")}
SELECT user_id, session_start, session_end, view_count, click_count FROM sessions
"""


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shopper log in arrival order and emit each session when it times out."""
    job_dirs = _folders(spark, "stream_session_state")
    log_path = table_path(data_dir, "shopper_log")
    return sessions.track_live_sessions(spark, log_path, *job_dirs, pace=TO_THE_END)


STREAM_SESSION_STATE_SQL = f"""
WITH {_SUBSCRIBED}, {arrival_sessions_cte("subscribed")}
SELECT * EXCLUDE (session_no) FROM sessions
"""


def stream_ad_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the session windows of on-time ad events as they close."""
    job_dirs = _folders(spark, "stream_ad_sessions")
    events_path = table_path(data_dir, "ad_events")
    return sessions.window_ad_sessions(spark, events_path, *job_dirs, pace=TO_THE_END)


STREAM_AD_SESSIONS_SQL = f"""
WITH {_TIMELY}, {ad_sessions_cte("timely")}
SELECT * EXCLUDE (campaign_count) FROM sessions
"""


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the shopper stream starting from 1 May and return ingestion statistics per shard and day."""
    job_dirs = _folders(spark, "stream_from_latest")
    log_path = table_path(data_dir, "shopper_log")
    return intake.consume_stream(
        spark, log_path, *job_dirs, start=utc_midnight(date(2025, 5, 1))
    )


STREAM_FROM_LATEST_SQL = """
SELECT shard, arrival_ts::DATE AS arrival_date, count(*) AS record_count, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(strlen(payload))::BIGINT AS payload_bytes
FROM shopper_log WHERE stream_name = 'input-event-stream' AND arrival_ts >= '2025-05-01' GROUP BY ALL
"""


def archive_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad log into the archive and summarize the archive by tenant, day, hour and event type."""
    job_dirs = _folders(spark, "archive_events_job")
    log_path = table_path(data_dir, "ad_log")
    return summarize_archive(intake.archive_ad_log(spark, log_path, *job_dirs))


ARCHIVE_EVENTS_JOB_SQL = f"""
WITH {AD_RECORDS_CTE}
SELECT tenant_id, ts::DATE AS dt, strftime(ts, '%H') AS hour, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count, max(seq) AS last_seq
FROM ad_records WHERE reject_reason IS NULL GROUP BY ALL
"""


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries in the ad event stream so that each event is counted once."""
    job_dirs = _folders(spark, "stream_drop_retries")
    deduplicated = intake.drop_retries(
        spark, table_path(data_dir, "ad_events"), *job_dirs, pace=TO_THE_END
    )
    return deduplicated.select("seq", *CAMPAIGN_KEY, "user_id", "event_type", "ts")


STREAM_DROP_RETRIES_SQL = """
SELECT seq, tenant_id, campaign_id, user_id, event_type, ts FROM ad_events
WINDOW copies AS (PARTITION BY tenant_id, campaign_id, user_id, session_id, product_id, ts, event_type
                  ORDER BY arrival_ts, seq)
QUALIFY coalesce(arrival_ts > lag(arrival_ts) OVER copies + INTERVAL 1 HOUR, true)
"""


def stream_tenant_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every minute in which a tenant exceeds its event rate limit."""
    job_dirs = _folders(spark, "stream_tenant_limits")
    events_path = table_path(data_dir, "ad_events")
    tenant_settings = read_table(spark, data_dir, "tenant_settings")
    return intake.watch_tenant_limits(spark, events_path, tenant_settings, *job_dirs)


STREAM_TENANT_LIMITS_SQL = """
SELECT tenant_id, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS event_count, events_per_minute,
       count(*) - events_per_minute AS excess
FROM ad_events JOIN tenant_settings USING (tenant_id) GROUP BY 1, 2, 4 HAVING excess > 0
"""


def stream_attribute_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each on-time click to its latest impression in the prior 24 hours, even if they arrive out of order."""
    job_dirs = _folders(spark, "stream_attribute_impressions")
    events_path = table_path(data_dir, "ad_events")
    return attribution.stream_impression_matches(
        spark, events_path, *job_dirs, pace=TO_THE_END
    )


STREAM_ATTRIBUTE_IMPRESSIONS_SQL = f"""
WITH {_TIMELY}
SELECT click.seq AS click_seq, click.tenant_id, click.campaign_id, click.ts AS click_ts,
       seen.seq AS impression_seq, seen.ts AS impression_ts
FROM timely click LEFT JOIN timely seen
  ON seen.event_type = 'AD_IMPRESSION' AND {same_journey_sql("seen", "click")}
 AND seen.ts < click.ts AND seen.ts >= click.ts - INTERVAL 24 HOUR
WHERE click.event_type = 'AD_CLICK'
QUALIFY row_number() OVER (PARTITION BY click.seq ORDER BY seen.ts DESC, seen.seq DESC) = 1
"""


def stream_click_to_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a conversion fact as soon as an on-time add-to-cart event matches an on-time click."""
    job_dirs = _folders(spark, "stream_click_to_basket")
    events_path = table_path(data_dir, "ad_events")
    facts = attribution.stream_conversions(spark, events_path, *job_dirs)
    return facts.select(
        F.col("seq").alias("click_seq"),
        *JOURNEY_KEY,
        F.col("ts").alias("click_ts"),
        "fact_type",
    )


STREAM_CLICK_TO_BASKET_SQL = f"""
WITH {_TIMELY}, {facts_cte("timely")}
SELECT seq AS click_seq, tenant_id, campaign_id, user_id, session_id, ts AS click_ts,
       'CAMPAIGN_CLICK_TO_BASKET' AS fact_type
FROM facts WHERE metric_type = 'click_to_basket'
"""


def stream_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running hourly and daily campaign totals, emitting only those that changed."""
    job_dirs = _folders(spark, "stream_campaign_metrics")
    events_path = table_path(data_dir, "ad_events")
    return metrics.stream_campaign_totals(spark, events_path, *job_dirs)


STREAM_CAMPAIGN_METRICS_SQL = f"""
WITH {_TIMELY}, {facts_cte("timely")}
SELECT grain, tenant_id, campaign_id, date_trunc(grain, ts) AS window_start, metric_type, count(*) AS metric_value
FROM facts, unnest(['hour', 'day']) grains(grain) GROUP BY ALL
"""


def stream_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact daily counts of the distinct customers who saw or clicked each campaign."""
    job_dirs = _folders(spark, "stream_daily_customers")
    events_path = table_path(data_dir, "ad_events")
    return metrics.stream_customer_counts(spark, events_path, *job_dirs)


STREAM_DAILY_CUSTOMERS_SQL = f"""
WITH {_TIMELY}, {facts_cte("timely")}
SELECT tenant_id, campaign_id, metric_date,
       count(DISTINCT user_id) FILTER (event_type = 'AD_IMPRESSION') AS impression_users,
       count(DISTINCT user_id) FILTER (event_type = 'AD_CLICK') AS click_users
FROM touches WHERE user_id IS NOT NULL GROUP BY ALL
"""


def stream_approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each campaign's approximate lifetime reach without storing per-user state."""
    job_dirs = _folders(spark, "stream_approx_reach")
    return metrics.stream_reach(spark, table_path(data_dir, "ad_events"), *job_dirs)


def realtime_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end real-time pipeline on the ad log and return daily totals from the recent metric store."""
    job_dirs = _folders(spark, "realtime_insights_job")
    log_path = table_path(data_dir, "ad_log")
    totals = insights.run_realtime_insights(
        spark,
        log_path,
        *job_dirs,
        TODAY,
        pace=TO_THE_END,
        lookback=None,
        period=BULK_PERIOD,
    )
    daily_totals = totals.filter(F.col("grain") == "day")
    return daily_totals.select(
        *CAMPAIGN_KEY,
        utc_date("window_start").alias("metric_date"),
        "metric_type",
        "metric_value",
    )


REALTIME_INSIGHTS_JOB_SQL = f"""
WITH {AD_RECORDS_CTE}, timely AS (FROM ad_records WHERE reject_reason IS NULL AND {ON_TIME_SQL}), {facts_cte("timely")}
SELECT tenant_id, campaign_id, metric_date, metric_type, count(*) AS metric_value
FROM facts WHERE metric_date >= '2025-05-01' GROUP BY ALL
"""


def mixed_format_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON and Avro ad records and return the archived rows plus quarantined rows with their reject reason."""
    output_dir, checkpoint_dir = _folders(spark, "mixed_format_intake_job")
    input_paths = [table_path(data_dir, name) for name in ("ad_log", "ad_avro_log")]
    writer_schemas = read_table(spark, data_dir, "avro_schemas")
    result = intake.take_in_ad_events(
        spark,
        *input_paths,
        writer_schemas,
        f"{output_dir}/log",
        f"{output_dir}/archive",
        checkpoint_dir,
        period=BULK_PERIOD,
    )
    return result.combined().select(
        "source_format", "seq", "reject_reason", *AD_TEXT_FIELDS, "ts", "dt"
    )


def producers_to_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process JSON and Avro logs in several micro-batches with impression attribution; return the recent metrics."""
    files_per_batch = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 2, _LEAST_FILES_PER_BATCH
    )
    return insights.run_realtime_insights(
        spark,
        table_path(data_dir, "ad_log"),
        *_folders(spark, "producers_to_store_job"),
        TODAY,
        pace=replace(TO_THE_END, files_per_batch=files_per_batch),
        avro_log=table_path(data_dir, "ad_avro_log"),
        writer_schemas=read_table(spark, data_dir, "avro_schemas"),
        period=BULK_PERIOD,
    )


def metric_store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a metric store from a snapshot, upsert the stream of new totals, and return the stored rows."""
    job_dirs = _folders(spark, "metric_store_upsert_job")
    updates_path = table_path(data_dir, "metric_updates")
    snapshot = read_table(spark, data_dir, "recent_metrics")
    return insights.apply_metric_updates(
        spark, updates_path, *job_dirs, TODAY, snapshot=snapshot
    )


METRIC_STORE_UPSERT_JOB_SQL = """
SELECT tenant_id, campaign_id, metric_date, metric_type, metric_value, update_id AS last_update_id
FROM (FROM recent_metrics UNION ALL BY NAME FROM metric_updates) WHERE metric_date >= '2025-05-01'
QUALIFY row_number() OVER (PARTITION BY tenant_id, campaign_id, metric_date, metric_type
                           ORDER BY update_id DESC NULLS LAST) = 1
"""
