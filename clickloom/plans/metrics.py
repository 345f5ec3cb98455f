"""Queries that aggregate campaign metrics from raw events."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import metrics
from clickloom.plans.shared_sql import ON_TIME_SQL, facts_cte
from clickloom.sources.tables import read_table

_FACT_COUNTS = """
    count(*) FILTER (metric_type = 'impressions') AS impression_count,
    count(*) FILTER (metric_type = 'clicks') AS click_count,
    count(*) FILTER (metric_type = 'click_to_basket') AS converted_clicks"""


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.build_metric_facts(read_table(spark, data_dir, "ad_events"))


def campaign_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for all metrics, with one row per impression, click and converted click."""
    return metrics.to_fact_table(_load_facts(spark, data_dir))


CAMPAIGN_FACTS_SQL = f"""
WITH {facts_cte("ad_events")}
SELECT seq, CASE metric_type WHEN 'impressions' THEN 'CAMPAIGN_IMPRESSION' WHEN 'clicks' THEN 'CAMPAIGN_CLICK'
                             ELSE 'CAMPAIGN_CLICK_TO_BASKET' END AS fact_type,
       tenant_id, campaign_id, user_id, session_id, ts
FROM facts
"""


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, clicks and click-to-basket conversions per tenant, campaign and day."""
    return metrics.compute_daily_counts(_load_facts(spark, data_dir))


DAILY_METRICS_SQL = f"""
WITH {facts_cte("ad_events")}
SELECT tenant_id, campaign_id, metric_date, metric_type, count(*) AS metric_value FROM facts GROUP BY ALL
"""


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly campaign metrics with a running total within each day."""
    return metrics.compute_hourly_counts(_load_facts(spark, data_dir))


HOURLY_METRICS_SQL = f"""
WITH {facts_cte("ad_events")},
hours AS (
    SELECT tenant_id, campaign_id, metric_date, hour(ts) AS metric_hour, metric_type, count(*) AS metric_value
    FROM facts GROUP BY ALL)
SELECT *, (sum(metric_value) OVER (PARTITION BY tenant_id, campaign_id, metric_date, metric_type
                                   ORDER BY metric_hour))::BIGINT AS day_to_hour
FROM hours
"""


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's click-through rate and click-to-basket conversion rate."""
    return metrics.compute_conversion_rates(_load_facts(spark, data_dir))


CONVERSION_RATE_SQL = f"""
WITH {facts_cte("ad_events")}
SELECT tenant_id, campaign_id, {_FACT_COUNTS}, click_count / nullif(impression_count, 0) AS click_through_rate,
       converted_clicks / nullif(click_count, 0) AS conversion_rate
FROM facts GROUP BY 1, 2
"""


def context_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's impressions, clicks and conversions by page, device and referrer."""
    return metrics.count_by_context(_load_facts(spark, data_dir))


CONTEXT_BREAKDOWN_SQL = f"""
WITH {facts_cte("ad_events")}
SELECT tenant_id, campaign_id, dimension, coalesce(context[dimension], '(none)') AS dimension_value, {_FACT_COUNTS}
FROM facts, unnest(['page', 'device', 'referrer']) dimensions(dimension) GROUP BY ALL
"""


def historical_campaign_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers for impressions, clicks and conversions per campaign and month."""
    return metrics.count_monthly_customers(_load_facts(spark, data_dir))


HISTORICAL_CAMPAIGN_CUSTOMERS_SQL = f"""
WITH {facts_cte("ad_events")}
SELECT tenant_id, campaign_id, date_trunc('month', ts)::DATE AS month_start,
       count(DISTINCT user_id) FILTER (metric_type = 'impressions') AS impression_users,
       count(DISTINCT user_id) FILTER (metric_type = 'clicks') AS click_users,
       count(DISTINCT user_id) FILTER (metric_type = 'click_to_basket') AS basket_users
FROM facts GROUP BY ALL
"""


def tenant_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event and customer counts by tenant, campaign and week, deduplicating customers in each subtotal."""
    return metrics.compute_weekly_rollup(read_table(spark, data_dir, "ad_events"))


TENANT_METRIC_ROLLUP_SQL = f"""
WITH {facts_cte("ad_events")}
SELECT ['campaign_week', 'campaign', 'tenant_week', 'tenant'][grouping(campaign_id, week_start) + 1] AS grain,
       tenant_id, campaign_id, week_start,
       count(*) FILTER (event_type = 'AD_IMPRESSION') AS impression_count,
       count(*) FILTER (event_type = 'AD_CLICK') AS click_count,
       count(DISTINCT user_id) FILTER (event_type = 'AD_IMPRESSION') AS impression_users,
       count(DISTINCT user_id) FILTER (event_type = 'AD_CLICK') AS click_users
FROM (SELECT *, date_trunc('week', ts)::DATE AS week_start FROM touches)
GROUP BY tenant_id, CUBE (campaign_id, week_start)
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics that the real-time view undercounts relative to the archive because of late events."""
    return metrics.compute_lateness_undercount(read_table(spark, data_dir, "ad_events"))


LATE_EVENT_REPORT_SQL = f"""
WITH archive AS ({DAILY_METRICS_SQL}),
timely AS (FROM ad_events WHERE {ON_TIME_SQL}),
{facts_cte("timely")},
realtime AS (SELECT tenant_id, campaign_id, metric_date, metric_type, count(*) AS counted FROM facts GROUP BY ALL)
SELECT tenant_id, campaign_id, metric_date, metric_type, metric_value AS archive_value,
       coalesce(counted, 0) AS realtime_value, archive_value - realtime_value AS missed
FROM archive LEFT JOIN realtime USING (tenant_id, campaign_id, metric_date, metric_type) WHERE missed > 0
"""
