"""Running campaign metrics computed from the ad event stream and upserted into keyed tables."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom import schemas
from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ALLOWED_LATENESS,
    ATTRIBUTION_WINDOW,
    CAMPAIGN_KEY,
    FACT_TYPES,
    MATCHED_CLICKS,
)
from clickloom.functions.events import is_on_time, is_event_type, all_not_null
from clickloom.functions.sketches import build_hll_sketch
from clickloom.functions.times import DAY, HOUR, floor_time, interval, utc_date
from clickloom.sources.folders import Folder
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.metric_store import open_totals_table
from clickloom.sources.versioned import Batch, VersionedTable
from clickloom.streaming.attribution import build_fact_stream
from clickloom.streaming.runner import (
    Consumer,
    BatchHandler,
    Pace,
    Query,
    Source,
    run_queries,
)

GRAINS = {"hour": HOUR, "day": DAY}

_CAMPAIGN_KEY_SCHEMA = "tenant_id STRING, campaign_id STRING"


def stream_campaign_totals(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    window: timedelta = ATTRIBUTION_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Write the `facts` table, upsert its hourly and daily totals into the `totals` table, and return the totals.

    After each micro-batch, the updated totals are also appended to the `changes` table with the
    batch number, as a change feed for downstream stores.
    """
    totals_table = open_totals_table(spark, f"{output_dir}/totals")
    changes_table = VersionedTable(
        spark, f"{output_dir}/changes", f"{schemas.TOTAL}, batch BIGINT"
    )

    def write_totals(batch_df: DataFrame, batch: Batch) -> None:
        changes_table.append(batch_df.withColumn("batch", F.lit(batch.number)), batch)
        totals_table.upsert(batch_df, batch)

    consumer = Consumer(spark, log, schemas.AD_EVENT, f"{checkpoint_dir}/facts", pace)
    facts_dir = f"{output_dir}/facts"
    run_queries(
        consumer.appending(build_fact_stream(consumer, window, lateness), facts_dir),
        build_totals_query(
            consumer,
            facts_dir,
            window + lateness,
            write_totals,
            f"{checkpoint_dir}/totals",
        ),
    )
    return totals_table.read().to(StructType.fromDDL(schemas.TOTAL))


def build_totals_query(
    event_consumer: Consumer,
    facts_dir: str,
    max_lag: timedelta,
    handler: BatchHandler,
    checkpoint_dir: str,
) -> Query:
    """Build the query that aggregates the facts from `event_consumer` and passes updated totals to `handler`.

    Each total includes its `metric_date`. This is a separate query because stream-stream joins only
    support append mode, while running totals need update mode. Facts trail their `clock_ts` by at most
    `max_lag`, and a day's totals are evicted from state once the watermark passes the end of that day.
    """
    Folder(event_consumer.spark, facts_dir).create()
    pace = replace(
        event_consumer.pace, files_per_batch=None, wall_clock=False, drain=False
    )
    fact_consumer = Consumer(
        event_consumer.spark,
        facts_dir,
        schemas.LIVE_FACT,
        checkpoint_dir,
        pace,
        clock="clock_ts",
    )
    metric_by_fact_type = F.map_from_arrays(
        F.lit(list(FACT_TYPES.values())), F.lit(list(FACT_TYPES))
    )
    metric_types = F.array(
        metric_by_fact_type[F.col("fact_type")],
        F.when(all_not_null("impression_seq"), MATCHED_CLICKS),
    )
    windows = (
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("ts", duration).alias("window_start"),
        )
        for grain, duration in GRAINS.items()
    )
    totals = (
        fact_consumer.watermarked(
            fact_consumer.records, "ts", max_lag, where=all_not_null("ts")
        )
        .select(
            *CAMPAIGN_KEY,
            "ts",
            F.explode(F.array_compact(metric_types)).alias("metric_type"),
        )
        .select("*", F.inline(F.array(*windows)))
        .groupBy(
            F.window("ts", interval(DAY)),
            "grain",
            *CAMPAIGN_KEY,
            "window_start",
            "metric_type",
        )
        .agg(F.count("*").alias("metric_value"))
    )
    return fact_consumer.updating(
        totals.withColumn("metric_date", utc_date("window_start")).drop("window"),
        handler,
    )


def stream_customer_counts(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    lateness: timedelta = ALLOWED_LATENESS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return exact daily counts of distinct users with impressions and with clicks per campaign.

    The state store holds one row per day, campaign, user and event type until the day's window closes.
    """
    event_type_by_metric = {"impression_users": AD_IMPRESSION, "click_users": AD_CLICK}
    consumer = Consumer(spark, log, schemas.AD_EVENT, checkpoint_dir, pace)
    events = consumer.records.filter(
        is_event_type(*event_type_by_metric.values())
        & all_not_null(*CAMPAIGN_KEY, "user_id")
        & is_on_time(lateness)
    )
    user_counts = (
        consumer.watermarked(
            events.select("ts", *CAMPAIGN_KEY, "user_id", "event_type"), "ts", lateness
        )
        .select(F.window("ts", interval(DAY)), *CAMPAIGN_KEY, "user_id", "event_type")
        .dropDuplicates()
        .groupBy("window", *CAMPAIGN_KEY)
        .agg(
            *(
                F.count_if(is_event_type(event_type)).alias(name)
                for name, event_type in event_type_by_metric.items()
            )
        )
        .withColumn("metric_date", utc_date("window.start"))
    )
    value_schema = ", ".join(f"{name} BIGINT" for name in event_type_by_metric)
    table = KeyedTable(
        spark,
        output_dir,
        f"{_CAMPAIGN_KEY_SCHEMA}, metric_date DATE",
        value_schema,
        ["metric_date"],
    )
    run_queries(consumer.updating(user_counts, table.upsert))
    return table.read()


def stream_reach(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    checkpoint_dir: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return each campaign's lifetime impression count and estimated reach.

    State is only one count and one HLL sketch per campaign, so late events can be included too.
    """
    consumer = Consumer(spark, log, schemas.AD_EVENT, checkpoint_dir, pace)
    estimated_users = F.hll_sketch_estimate(build_hll_sketch("user_id"))
    reach_df = (
        consumer.records.filter(
            is_event_type(AD_IMPRESSION) & all_not_null(*CAMPAIGN_KEY, "user_id")
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("impression_count"),
            F.least(estimated_users, F.count("*")).alias("reach"),
        )
    )
    table = KeyedTable(
        spark, output_dir, _CAMPAIGN_KEY_SCHEMA, "impression_count BIGINT, reach BIGINT"
    )
    run_queries(consumer.updating(reach_df, table.upsert))
    return table.read()
