"""End-to-end streaming pipeline from producer records to the archive, sessions, facts and the metric store.

                                       ┌─► archive
    JSON, Avro ─► validate ─► log ─────┼─► sessions
                     └─► quarantine    └─► facts ─► metrics

Each arrow into a table is a streaming query with its own checkpoint.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.domain import (
    ALLOWED_LATENESS,
    ATTRIBUTION_WINDOW,
    DEFAULT_SHARDS,
    LOG_PERIOD,
    RECENT_DAYS,
    SESSION_GAP,
)
from clickloom.functions.times import DAY, utc_today
from clickloom.sources.metric_store import MetricStore
from clickloom.sources.versioned import Batch
from clickloom.streaming.attribution import build_fact_stream
from clickloom.streaming.intake import IngestionPipeline
from clickloom.streaming.metrics import build_totals_query
from clickloom.streaming.runner import Consumer, Pace, Source, run_queries
from clickloom.streaming.sessions import stream_session_windows


def run_realtime_insights(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    today: date | None = None,
    window: timedelta = ATTRIBUTION_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    recent_days: int = RECENT_DAYS,
    pace: Pace = Pace(),
    *,
    avro_log: str | DataFrame | None = None,
    writer_schemas: DataFrame | None = None,
    lookback: timedelta | None = DAY,
    shard_count: int = DEFAULT_SHARDS,
    period: timedelta = LOG_PERIOD,
) -> DataFrame:
    """Populate all tables from a `log` of JSON ad events and an optional `avro_log`; return hourly and daily totals.

    Valid events are written to the sharded `events` log and to `archive`; invalid payloads go to
    `archive/quarantine`. Only events that arrive within `lateness` reach `sessions`, `facts` and
    `metrics`. The `metrics` table retains the last `recent_days` before `today`, which defaults to
    the current UTC date, evaluated per batch. Each click is matched to its latest impression within
    `lookback`; pass None to disable matching.
    """
    store = MetricStore(spark, f"{output_dir}/metrics")
    facts_dir = f"{output_dir}/facts"

    def upsert_recent_totals(totals: DataFrame, batch: Batch) -> None:
        cutoff = _get_cutoff_date(today, recent_days)
        store.upsert_totals(totals.filter(F.col("metric_date") >= cutoff), batch)
        store.drop_before(cutoff)

    store.drop_before(_get_cutoff_date(today, recent_days))
    ingestion = IngestionPipeline(
        spark,
        f"{output_dir}/events",
        f"{output_dir}/archive",
        checkpoint_dir,
        period,
        pace,
    )
    publish_stage = ingestion.publishing(log, avro_log, writer_schemas, shard_count)
    sessions_consumer = ingestion.consumer("sessions")
    facts_consumer = ingestion.consumer("facts")
    run_queries(
        publish_stage,
        [
            ingestion.archiving(),
            sessions_consumer.appending(
                stream_session_windows(sessions_consumer, SESSION_GAP, lateness),
                f"{output_dir}/sessions",
            ),
            facts_consumer.appending(
                build_fact_stream(facts_consumer, window, lateness, lookback), facts_dir
            ),
        ],
        build_totals_query(
            facts_consumer,
            facts_dir,
            window + lateness,
            upsert_recent_totals,
            f"{checkpoint_dir}/metrics",
        ),
    )
    return store.read_totals()


def apply_metric_updates(
    spark: SparkSession,
    updates: Source,
    store_dir: str,
    checkpoint_dir: str,
    today: date | None = None,
    recent_days: int = RECENT_DAYS,
    snapshot: DataFrame | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert a stream of new totals into the metric store, drop expired partitions, and return the daily totals.

    If given, `snapshot` initializes the store. It is loaded only once, even across job restarts.
    """
    store = MetricStore(spark, store_dir)

    def upsert_recent_totals(totals: DataFrame, batch: Batch) -> None:
        cutoff = _get_cutoff_date(today, recent_days)
        store.upsert(totals.filter(F.col("metric_date") >= cutoff), batch)
        store.drop_before(cutoff)

    if snapshot is not None:
        store.load(snapshot, Batch("snapshot", 0))
    store.drop_before(_get_cutoff_date(today, recent_days))
    consumer = Consumer(spark, updates, schemas.METRIC_UPDATE, checkpoint_dir, pace)
    run_queries(consumer.handling(consumer.records, upsert_recent_totals))
    return store.read()


def _get_cutoff_date(today: date | None, recent_days: int) -> date:
    return (today or utc_today()) - recent_days * DAY
