"""Build, backfill and expire the recent metric store, and answer requests from it and the archive."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import ATTRIBUTION_WINDOW, RECENT_DAYS, SERIES_KEY
from clickloom.functions.events import all_not_null
from clickloom.functions.times import utc_today
from clickloom.jobs.tables import open_table
from clickloom.operators.insights import answer_requests, build_daily_customer_sketches
from clickloom.operators.metrics import compute_daily_counts, build_metric_facts
from clickloom.operators.routing import (
    by_span,
    validate_insight_requests,
    with_cutoff_date,
)
from clickloom.operators.scoping import filter_by_date_range
from clickloom.runtime import materialize, run_concurrently
from clickloom.sources.archive import Archive
from clickloom.sources.metric_store import MetricStore
from clickloom.sources.versioned import VersionedTable


def build_stores_and_answer(
    events: DataFrame,
    requests: DataFrame,
    settings: DataFrame,
    output_dir: str,
    today: date,
) -> DataFrame:
    """Build `archive` and `metrics` in `output_dir` from raw events, and write the `answers` table.

    A request is routed to the metric store only if its entire date range is in its tenant's retention
    window. Rerunning the job overwrites all three tables. Returns the written `answers` table.
    """
    spark = events.sparkSession
    archive = Archive(spark, f"{output_dir}/archive")
    store = MetricStore(spark, f"{output_dir}/metrics")
    (max_recent_days,) = settings.agg(
        F.greatest(F.max("recent_days"), F.lit(RECENT_DAYS))
    ).first()
    first_day = date.fromordinal(max(today.toordinal() - max_recent_days, 1))
    daily_counts = compute_daily_counts(
        build_metric_facts(filter_by_date_range(events, first_day, None))
    )
    recent_counts = with_cutoff_date(daily_counts, today, settings=settings).filter(
        F.col("metric_date") >= F.col("cutoff_date")
    )
    run_concurrently(
        spark,
        partial(archive.rebuild, events.filter(all_not_null("tenant_id", "ts"))),
        partial(store.load, recent_counts),
    )

    answers = answer_requests(
        requests, store.read(), archive.read(), today, rule=by_span, settings=settings
    )
    answers = answers.select("request_id", "metric_type", "route", "answer")
    table = VersionedTable(spark, f"{output_dir}/answers", answers.schema)
    table.replace(answers)
    return table.read()


def ask(
    spark: SparkSession,
    stores_dir: str,
    tenant_id: str,
    campaign_id: str,
    metric_type: str,
    start_date: date | None = None,
    end_date: date | None = None,
    today: date | None = None,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Answer a single insight request from the `metrics` and `archive` tables in `stores_dir`.

    Returns one row with `route` and `answer` columns. Raises `ValueError` if the request is invalid.
    """
    request_rows = [(0, tenant_id, campaign_id, metric_type, start_date, end_date)]
    request = spark.createDataFrame(request_rows, schemas.INSIGHT_REQUEST)
    if reject_reason := validate_insight_requests(request).first().reject_reason:
        raise ValueError(f"The question is refused: {reject_reason}.")
    metrics = MetricStore(spark, f"{stores_dir}/metrics").read()
    archived_events = open_table(spark, f"{stores_dir}/archive")
    return answer_requests(
        request, metrics, archived_events, today or utc_today(), recent_days
    ).select("route", "answer")


def backfill_metrics(
    archived: DataFrame,
    store: MetricStore,
    first_day: date,
    last_day: date,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Recompute metrics for an inclusive date range from archived events and reconcile the store.

    Other dates are untouched. Returns every key in the range with its old and new value and whether
    it was inserted, updated, deleted or unchanged.
    """
    facts = build_metric_facts(
        filter_by_date_range(archived, first_day, last_day, overhang=window),
        window=window,
    )
    daily_counts = compute_daily_counts(facts.filter(F.col("metric_date") <= last_day))
    return store.correct(daily_counts, first_day, last_day)


def refresh_customer_sketches(
    archived: DataFrame,
    sketches_dir: str,
    first_day: date | None = None,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Rebuild customer sketches per campaign, day and metric from `first_day` onward, and return the full table."""
    sketches = build_daily_customer_sketches(
        build_metric_facts(
            filter_by_date_range(archived, first_day, None), window=window
        )
    )
    table = VersionedTable(
        archived.sparkSession,
        sketches_dir,
        sketches.schema,
        ["metric_date"],
        SERIES_KEY,
    )
    table.replace(
        sketches,
        first_day
        and {
            partition
            for partition in table.partitions()
            if partition[0] >= str(first_day)
        },
    )
    return table.read()


def expire_store(
    store: MetricStore,
    today: date,
    recent_days: int = RECENT_DAYS,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Delete rows older than each tenant's retention window, and summarize expired and retained rows per tenant."""
    counts_before = materialize(
        store.read().groupBy("tenant_id").agg(F.count("*").alias("rows_before"))
    )
    store.expire(today, recent_days, settings)
    retained_stats = (
        store.read()
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("kept_rows"),
            F.sum("metric_value").alias("kept_value"),
            F.min("metric_date").alias("oldest_date"),
        )
    )
    expired_rows = (F.col("rows_before") - F.col("kept_rows")).alias("expired_rows")
    return (
        with_cutoff_date(counts_before, today, recent_days, settings)
        .join(retained_stats, "tenant_id", "left")
        .fillna(0, ["kept_rows", "kept_value"])
        .select(
            "tenant_id",
            "cutoff_date",
            expired_rows,
            "kept_rows",
            "kept_value",
            "oldest_date",
        )
    )
