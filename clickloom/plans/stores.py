"""Query and maintenance plans for the recent metric store and the historical archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.domain import AD_CLICK, AD_IMPRESSION, RECENT_DAYS
from clickloom.functions.events import all_not_null
from clickloom.functions.times import DAY, utc_midnight
from clickloom.jobs.adhoc import query_archive, run_statements
from clickloom.jobs.archiving import export_tenant_events, merge_into_archive
from clickloom.jobs.metrics import backfill_metrics, expire_store
from clickloom.operators import metric_reports
from clickloom.plans.dates import TODAY
from clickloom.plans.shared_sql import facts_cte
from clickloom.runtime import new_workspace_path
from clickloom.sources.archive import Archive
from clickloom.sources.metric_store import MetricStore
from clickloom.sources.tables import read_table


def _build_metric_store(spark: SparkSession, data_dir: str) -> MetricStore:
    store = MetricStore(spark, new_workspace_path(spark, "metrics"))
    store.load(read_table(spark, data_dir, "recent_metrics"))
    return store


def _build_event_archive(spark: SparkSession, data_dir: str) -> str:
    archive_dir = new_workspace_path(spark, "archive")
    Archive(spark, archive_dir).append(
        read_table(spark, data_dir, "ad_events").filter(all_not_null("tenant_id", "ts"))
    )
    return archive_dir


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's metrics in the recent window, numbered by date descending, then by metric type."""
    return metric_reports.get_metric_series(
        read_table(spark, data_dir, "recent_metrics"), TODAY - RECENT_DAYS * DAY, TODAY
    )


METRIC_SERIES_SQL = """
SELECT *, row_number() OVER (PARTITION BY tenant_id, campaign_id ORDER BY metric_date DESC, metric_type)
          AS series_position
FROM recent_metrics WHERE metric_date BETWEEN '2025-05-01' AND '2025-05-31'
"""


def recent_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each campaign's impressions, clicks and conversions for today, the last 7 days and the last 30 days."""
    return metric_reports.compute_period_totals(
        read_table(spark, data_dir, "recent_metrics"), TODAY
    )


RECENT_CAMPAIGN_TOTALS_SQL = """
WITH periods AS (
    SELECT *, if(DATE '2025-05-31' - metric_date BETWEEN 0 AND period_days - 1, coalesce(metric_value, 0), 0) AS counted
    FROM recent_metrics, unnest([1, 7, 30]) lengths(period_days))
SELECT tenant_id, campaign_id, period_days,
       sum(if(metric_type = 'impressions', counted, 0))::BIGINT AS impression_count,
       sum(if(metric_type = 'clicks', counted, 0))::BIGINT AS click_count,
       sum(if(metric_type = 'click_to_basket', counted, 0))::BIGINT AS basket_count
FROM periods GROUP BY ALL
"""


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past week's top ten campaigns per tenant and metric, with their previous week's value and rank."""
    return metric_reports.build_leaderboard(
        read_table(spark, data_dir, "recent_metrics"), TODAY
    )


TOP_CAMPAIGNS_SQL = """
WITH weeks AS (
    SELECT tenant_id, metric_type, campaign_id,
           coalesce(sum(metric_value) FILTER (metric_date >= '2025-05-25'), 0)::BIGINT AS week_value,
           coalesce(sum(metric_value) FILTER (metric_date < '2025-05-25'), 0)::BIGINT AS previous_value
    FROM recent_metrics WHERE metric_date BETWEEN '2025-05-18' AND '2025-05-31' GROUP BY ALL)
SELECT tenant_id, metric_type, row_number() OVER (board ORDER BY week_value DESC, campaign_id) AS week_rank,
       campaign_id, week_value, previous_value,
       if(previous_value > 0, row_number() OVER (board ORDER BY previous_value DESC, campaign_id), NULL)
           AS previous_rank
FROM weeks WINDOW board AS (PARTITION BY tenant_id, metric_type) QUALIFY week_rank <= 10 AND week_value > 0
"""


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a campaign metric spikes or drops relative to its trailing 7-day median."""
    return metric_reports.detect_anomalies(
        read_table(spark, data_dir, "recent_metrics")
    )


METRIC_ANOMALIES_SQL = """
WITH days AS (
    SELECT tenant_id, campaign_id, metric_type, min(metric_date) AS first_day,
           unnest(generate_series(min(metric_date), max(metric_date), INTERVAL 1 DAY))::DATE AS metric_date
    FROM recent_metrics GROUP BY 1, 2, 3),
judged AS (
    SELECT tenant_id, campaign_id, metric_date, metric_type, first_day, coalesce(metric_value, 0) AS value,
           quantile_disc(coalesce(metric_value, 0), 0.5) OVER (
               PARTITION BY tenant_id, campaign_id, metric_type ORDER BY metric_date
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM days LEFT JOIN recent_metrics USING (tenant_id, campaign_id, metric_date, metric_type))
SELECT tenant_id, campaign_id, metric_date, metric_type, value AS metric_value, baseline,
       CASE WHEN value >= 10 AND value > 3 * baseline THEN 'spike'
            WHEN baseline >= 10 AND baseline > 3 * value THEN 'drop' END AS anomaly
FROM judged WHERE metric_date >= first_day + 7 AND anomaly IS NOT NULL
"""


def metric_update_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed of running totals to deltas, for stores that increment rather than overwrite."""
    return metric_reports.compute_update_deltas(
        read_table(spark, data_dir, "metric_updates")
    )


METRIC_UPDATE_DELTAS_SQL = """
SELECT *, metric_value - lag(metric_value, 1, 0) OVER (
              PARTITION BY tenant_id, campaign_id, metric_date, metric_type ORDER BY update_id) AS delta
FROM (SELECT DISTINCT * EXCLUDE (emitted_ts) FROM metric_updates) QUALIFY delta <> 0
"""


def expire_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete metrics older than each tenant's retention window and summarize expired and retained rows per tenant."""
    tenant_settings = read_table(spark, data_dir, "tenant_settings")
    return expire_store(
        _build_metric_store(spark, data_dir), TODAY, settings=tenant_settings
    )


EXPIRE_METRICS_SQL = """
WITH dated AS (
    SELECT *, DATE '2025-05-31' - coalesce(recent_days, 30) AS cutoff_date, metric_date >= cutoff_date AS kept
    FROM recent_metrics LEFT JOIN tenant_settings USING (tenant_id))
SELECT tenant_id, cutoff_date, count(*) FILTER (NOT kept) AS expired_rows, count(*) FILTER (kept) AS kept_rows,
       coalesce(sum(metric_value) FILTER (kept), 0)::BIGINT AS kept_value, min(metric_date) FILTER (kept) AS oldest_date
FROM dated GROUP BY ALL
"""


def metric_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one week of the metric store from raw events and return the change applied to each key."""
    events = read_table(spark, data_dir, "ad_events")
    return backfill_metrics(
        events,
        _build_metric_store(spark, data_dir),
        date(2025, 5, 10),
        date(2025, 5, 16),
    )


METRIC_BACKFILL_JOB_SQL = f"""
WITH {facts_cte("ad_events")},
recounted AS (SELECT tenant_id, campaign_id, metric_date, metric_type, count(*) AS new_value FROM facts GROUP BY ALL)
SELECT tenant_id, campaign_id, metric_date, metric_type, metric_value AS old_value, new_value,
       CASE WHEN recent_metrics.tenant_id IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
            WHEN new_value = metric_value THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM recent_metrics FULL JOIN recounted USING (tenant_id, campaign_id, metric_date, metric_type)
WHERE metric_date BETWEEN '2025-05-10' AND '2025-05-16'
"""


def archive_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events up to mid-May, merge an overlapping replay of the rest, and return row counts per partition."""
    events = read_table(spark, data_dir, "ad_events")
    arrival_ts = F.col("arrival_ts")
    archive_dir = new_workspace_path(spark, "archive")
    merge_into_archive(
        events.filter(arrival_ts < utc_midnight(date(2025, 5, 16))), archive_dir
    )
    return merge_into_archive(
        events.filter(arrival_ts >= utc_midnight(date(2025, 5, 14))), archive_dir
    )


ARCHIVE_LATE_MERGE_SQL = """
SELECT tenant_id, ts::DATE AS dt, count(*) FILTER (arrival_ts < '2025-05-16') AS rows_before,
       count(*) FILTER (arrival_ts >= '2025-05-16') AS rows_added, count(*) AS rows_after
FROM ad_events WHERE tenant_id <> '' AND ts IS NOT NULL GROUP BY ALL
"""


def tenant_archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one tenant's archived clicks on one campaign up to the end of April."""
    archive_dir = _build_event_archive(spark, data_dir)
    output_dir = new_workspace_path(spark, "extract")
    return export_tenant_events(
        spark,
        archive_dir,
        output_dir,
        "retail-01",
        "cmp-7",
        AD_CLICK,
        last_day=date(2025, 4, 30),
    )


TENANT_ARCHIVE_EXTRACT_SQL = """
SELECT seq, user_id, session_id, product_id, ts, ts::DATE AS dt, context['page'] AS page, context['device'] AS device
FROM ad_events WHERE tenant_id = 'retail-01' AND campaign_id = 'cmp-7' AND event_type = 'AD_CLICK' AND ts < '2025-05-01'
"""

_ANALYST_QUERY = """
SELECT campaign_id, context['page'] AS page, count_if(event_type = :shown) AS impressions,
       count_if(event_type = :clicked) AS clicks, count(DISTINCT user_id) AS customers
FROM ad_events WHERE event_type IN (:shown, :clicked) GROUP BY ALL
"""


def adhoc_archive_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc query for campaign metrics by page, scoped to one tenant's last year of archived events."""
    parameters = {"shown": AD_IMPRESSION, "clicked": AD_CLICK}
    archive_dir = _build_event_archive(spark, data_dir)
    return query_archive(
        spark,
        archive_dir,
        _ANALYST_QUERY,
        "retail-01",
        TODAY - 365 * DAY,
        TODAY,
        parameters,
    )


ADHOC_ARCHIVE_SQL_SQL = """
SELECT campaign_id, context['page'] AS page, count(*) FILTER (event_type = 'AD_IMPRESSION') AS impressions,
       count(*) FILTER (event_type = 'AD_CLICK') AS clicks, count(DISTINCT user_id) AS customers
FROM ad_events
WHERE tenant_id = 'retail-01' AND event_type IN ('AD_IMPRESSION', 'AD_CLICK')
  AND ts::DATE BETWEEN '2024-05-31' AND '2025-05-31'
GROUP BY ALL
"""


def analyst_statement_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each analyst statement scoped to its tenant and date range, reporting a reason for any that cannot run."""
    statements = read_table(spark, data_dir, "analyst_statements")
    return run_statements(
        statements,
        _build_event_archive(spark, data_dir),
        new_workspace_path(spark, "statements"),
    )
