"""Queries that serve insight requests: clicks, impressions and click-to-basket for a campaign and date range."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.domain import CLICK_TO_BASKET, CLICKS, IMPRESSIONS
from clickloom.jobs.metrics import build_stores_and_answer, refresh_customer_sketches
from clickloom.operators import insights, routing
from clickloom.operators.scan_cost import scan_costs
from clickloom.plans.dates import TODAY
from clickloom.plans.shared_sql import facts_cte
from clickloom.runtime import new_workspace_path
from clickloom.sources.tables import read_table, read_tables

_ASKED_FOR = """
    found.tenant_id = request.tenant_id AND found.campaign_id = request.campaign_id
    AND found.metric_type = request.metric_type
    AND found.metric_date BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')"""
_STORED_TOTAL = f"SELECT coalesce(sum(metric_value), 0)::BIGINT FROM recent_metrics found WHERE {_ASKED_FOR}"
_EVENT_COUNT = f"SELECT count(*) FROM facts found WHERE {_ASKED_FOR}"
_CUSTOMER_COUNT = f"SELECT count(DISTINCT user_id) FROM facts found WHERE {_ASKED_FOR}"
_KNOWN_METRIC = "metric_type IN ('impressions', 'clicks', 'click_to_basket')"
_ROUTED_ANSWERS = f"""
WITH {facts_cte("ad_events")}
SELECT request_id, if(end_date < '2025-05-01', 'historical', 'recent') AS route,
       if(end_date < '2025-05-01', ({_CUSTOMER_COUNT}), ({_STORED_TOTAL})) AS answer
FROM insight_requests request
"""


def _answer_routed_requests(
    spark: SparkSession, data_dir: str, metric_type: str
) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "insight_requests", "recent_metrics", "ad_events"
    )
    return insights.answer_requests(*tables, TODAY, metric_types=[metric_type]).select(
        "request_id", "route", "answer"
    )


def campaign_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve click requests from the recent store or the archive, routed by end date."""
    return _answer_routed_requests(spark, data_dir, CLICKS)


CAMPAIGN_CLICKS_SQL = f"{_ROUTED_ANSWERS} WHERE metric_type = 'clicks'"


def campaign_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve impression requests from the recent store or the archive, routed by end date."""
    return _answer_routed_requests(spark, data_dir, IMPRESSIONS)


CAMPAIGN_IMPRESSIONS_SQL = f"{_ROUTED_ANSWERS} WHERE metric_type = 'impressions'"


def campaign_click_to_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve click-to-basket requests from the recent store or by running attribution over the archive."""
    return _answer_routed_requests(spark, data_dir, CLICK_TO_BASKET)


CAMPAIGN_CLICK_TO_BASKET_SQL = (
    f"{_ROUTED_ANSWERS} WHERE metric_type = 'click_to_basket'"
)


def recent_store_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests from the recent store only, for dashboards that must not scan the archive."""
    requests, metrics = read_tables(
        spark, data_dir, "insight_requests", "recent_metrics"
    )
    return insights.answer_from_store(requests, metrics).select(
        "request_id", "metric_type", "answer"
    )


RECENT_STORE_ANSWERS_SQL = f"""
SELECT request_id, metric_type, ({_STORED_TOTAL}) AS answer FROM insight_requests request WHERE {_KNOWN_METRIC}
"""


def archive_customer_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's exact distinct customer count from the archive, even for recent date ranges."""
    requests, events = read_tables(spark, data_dir, "insight_requests", "ad_events")
    return insights.answer_from_archive(requests, events).select(
        "request_id", "metric_type", "answer"
    )


ARCHIVE_CUSTOMER_ANSWERS_SQL = f"""
WITH {facts_cte("ad_events")}
SELECT request_id, metric_type, ({_CUSTOMER_COUNT}) AS answer FROM insight_requests request WHERE {_KNOWN_METRIC}
"""


def campaign_metric_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests by adding archive counts before the cutoff to recent store totals on or after it."""
    tables = read_tables(
        spark, data_dir, "insight_requests", "recent_metrics", "ad_events"
    )
    return insights.answer_from_both(*tables, TODAY).select(
        "request_id", "archive_part", "recent_part", "answer"
    )


CAMPAIGN_METRIC_HYBRID_SQL = f"""
WITH {facts_cte("ad_events")},
parts AS (
    SELECT request_id, ({_EVENT_COUNT} AND metric_date < '2025-05-01') AS archive_part,
           ({_STORED_TOTAL} AND metric_date >= '2025-05-01') AS recent_part
    FROM insight_requests request WHERE {_KNOWN_METRIC})
SELECT *, archive_part + recent_part AS answer FROM parts
"""


def events_to_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recent store and archive from raw events, then serve requests using each tenant's recent window."""
    tables = read_tables(
        spark, data_dir, "ad_events", "insight_requests", "tenant_settings"
    )
    return build_stores_and_answer(*tables, new_workspace_path(spark, "answers"), TODAY)


EVENTS_TO_ANSWERS_JOB_SQL = f"""
WITH {facts_cte("ad_events")},
routed AS (
    SELECT *, DATE '2025-05-31' - coalesce(recent_days, 30) AS cutoff,
           if(start_date >= cutoff AND coalesce(end_date, cutoff) >= cutoff, 'recent', 'historical') AS route
    FROM insight_requests LEFT JOIN tenant_settings USING (tenant_id) WHERE {_KNOWN_METRIC})
SELECT request_id, metric_type, route, if(route = 'recent', ({_EVENT_COUNT}), ({_CUSTOMER_COUNT})) AS answer
FROM routed request
"""


def approx_request_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per campaign, day and metric, then estimate each request's distinct customers from them."""
    requests, events = read_tables(spark, data_dir, "insight_requests", "ad_events")
    sketches = refresh_customer_sketches(events, new_workspace_path(spark, "sketches"))
    return insights.estimate_customers(requests, sketches).select(
        "request_id", "customers"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each request has a tenant, a campaign, a known metric and an allowed date range."""
    requests, settings = read_tables(
        spark, data_dir, "insight_requests", "tenant_settings"
    )
    return routing.validate_insight_requests(requests, settings).select(
        "request_id", "range_days", "reject_reason"
    )


VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, end_date - start_date + 1 AS range_days,
       CASE WHEN coalesce(tenant_id, '') = '' THEN 'missing_tenant'
            WHEN regexp_full_match(coalesce(campaign_id, ''), ' *') THEN 'empty_campaign'
            WHEN NOT {_KNOWN_METRIC} THEN 'unknown_metric'
            WHEN start_date > end_date THEN 'reversed_range'
            WHEN range_days > max_range_days THEN 'range_too_long' END AS reject_reason
FROM insight_requests LEFT JOIN tenant_settings USING (tenant_id)
"""


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request routing by end date and by full date range, counting the days end-date routing misses."""
    return routing.compare_routes(
        read_table(spark, data_dir, "insight_requests"), TODAY
    )


ROUTE_REQUESTS_SQL = """
SELECT request_id, if(end_date < '2025-05-01', 'historical', 'recent') AS route_by_end,
       if(start_date >= '2025-05-01', route_by_end, 'historical') AS route_by_span,
       if(route_by_end = route_by_span, 0, DATE '2025-05-01' - start_date) AS uncovered_days
FROM insight_requests
"""


def request_scan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive partitions and rows each request would scan, flagging scans of more than 5% of all rows."""
    requests, events = read_tables(spark, data_dir, "insight_requests", "ad_events")
    return scan_costs(requests, events).select(
        "request_id", "partition_count", "scan_rows", "over_budget"
    )


REQUEST_SCAN_COST_SQL = """
WITH partitions AS (
    SELECT tenant_id, date_trunc('hour', ts) AS hour, event_type, count(*) AS size
    FROM ad_events WHERE tenant_id <> '' AND ts IS NOT NULL GROUP BY ALL)
SELECT request_id, count(size) AS partition_count, coalesce(sum(size), 0)::BIGINT AS scan_rows,
       coalesce(20 * sum(size) > (SELECT sum(size) FROM partitions), false) AS over_budget
FROM insight_requests request LEFT JOIN partitions
  ON partitions.tenant_id = request.tenant_id
 AND hour::DATE BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
 AND CASE metric_type WHEN 'impressions' THEN event_type = 'AD_IMPRESSION'
                      WHEN 'clicks' THEN event_type = 'AD_CLICK'
                      WHEN 'click_to_basket' THEN event_type IN ('AD_CLICK', 'ADD_TO_CART') END
GROUP BY request_id
"""
