"""Audience metrics: campaign reach, frequency, cohort retention and click bursts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    CAMPAIGN_KEY,
    SHOPPER_KEY,
)
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.functions.times import MINUTE, micros, utc_date, utc_week
from clickloom.operators.ordering import SlicedOrder


def count_return_visits(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `users` per key, active date (`metric_date`) and previous active date (`previous_date`).

    The result size is bounded by the number of dates rather than users, but it still supports exact
    distinct user counts over any date range. `previous_date` is null on a user's first active day.
    """
    active_dates = F.col("days")
    return (
        activity.filter(all_not_null("user_id"))
        .groupBy("user_id", *keys)
        .agg(F.sort_array(F.collect_set("metric_date")).alias("days"))
        .select(
            *keys,
            active_dates,
            F.posexplode(active_dates).alias("index", "metric_date"),
        )
        .groupBy(
            *keys,
            "metric_date",
            F.get(active_dates, F.col("index") - 1).alias("previous_date"),
        )
        .agg(F.count("*").alias("users"))
    )


def compute_rolling_reach(
    events: DataFrame, period_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact rolling and cumulative distinct viewer counts per campaign and active day.

    Each active day adds a viewer to the count, either that day or when their previous visit expires
    if that is later, and removes them one period after it. Reach is the running sum of these deltas.
    """
    impressions = events.filter(
        is_event_type(AD_IMPRESSION) & all_not_null(*CAMPAIGN_KEY, "ts")
    )
    visits = count_return_visits(
        impressions.withColumn("metric_date", utc_date("ts")), CAMPAIGN_KEY
    )
    metric_date = F.col("metric_date")
    previous_date = F.col("previous_date")
    users = F.col("users")

    def build_delta(measure: str, effective_date: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            effective_date.alias("metric_date"),
            amount.alias("change"),
        )

    periods = {f"reach_{days}d": days for days in period_days}
    deltas = [
        build_delta("viewers", metric_date, users),
        build_delta(
            "new_users", metric_date, F.when(previous_date.isNull(), users).otherwise(0)
        ),
    ]
    for name, days in periods.items():
        deltas.append(
            build_delta(
                name, F.greatest(metric_date, F.date_add(previous_date, days)), users
            )
        )
        deltas.append(build_delta(name, F.date_add(metric_date, days), -users))

    def sum_deltas(measure: str) -> Column:
        return F.sum(F.when(F.col("measure") == measure, F.col("change"))).alias(
            measure
        )

    cumulative_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("metric_date")
    return (
        visits.select(*CAMPAIGN_KEY, F.inline(F.array(*deltas)))
        .groupBy(*CAMPAIGN_KEY, "metric_date")
        .agg(*map(sum_deltas, ["viewers", "new_users", *periods]))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in periods})
        .withColumn("reach_to_date", F.sum("new_users").over(cumulative_window))
        .filter(F.col("viewers") > 0)
        .drop("viewers")
    )


def compute_frequency_distribution(
    events: DataFrame, max_frequency: int = 10
) -> DataFrame:
    """Count each campaign's viewers by impression frequency; the `max_frequency` bucket includes higher counts."""
    return (
        events.filter(
            is_event_type(AD_IMPRESSION, AD_CLICK)
            & all_not_null(*CAMPAIGN_KEY, "user_id")
        )
        .groupBy(*CAMPAIGN_KEY, "user_id")
        .agg(
            F.count_if(is_event_type(AD_IMPRESSION)).alias("impressions"),
            F.bool_or(is_event_type(AD_CLICK)).alias("clicked"),
        )
        .filter(F.col("impressions") > 0)
        .groupBy(
            *CAMPAIGN_KEY,
            F.least("impressions", F.lit(max_frequency)).cast("int").alias("frequency"),
        )
        .agg(
            F.count("*").alias("user_count"),
            F.sum("impressions").alias("impression_count"),
            F.count_if("clicked").alias("click_users"),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, add-to-cart users and retention for cohorts by week of first click."""
    ts = F.col("ts")
    first_click = F.col("first_click")
    cohort_key = ["tenant_id", "cohort_week"]
    weekly_activity = (
        events.filter(all_not_null(*SHOPPER_KEY, "ts"))
        .groupBy(*SHOPPER_KEY, utc_week("ts").alias("week"))
        .agg(
            F.min(F.when(is_event_type(AD_CLICK), ts)).alias("first_click"),
            F.max(ts).alias("last_event"),
            F.max(F.when(is_event_type(ADD_TO_CART), ts)).alias("last_cart"),
        )
        .withColumn(
            "first_click",
            F.min(first_click).over(Window.partitionBy("user_id", "tenant_id")),
        )
        .filter(F.col("last_event") >= first_click)
        .withColumn("cohort_week", utc_week("first_click"))
        .groupBy(
            *cohort_key,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("last_cart") >= first_click).alias("cart_users"),
        )
    )
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy(*cohort_key))
    return weekly_activity.select(
        *cohort_key,
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        "cart_users",
    ).withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def detect_click_bursts(
    events: DataFrame, period: timedelta = MINUTE, threshold: int = 10
) -> DataFrame:
    """Find users with at least `threshold` ad clicks in a sliding window of length `period`.

    Each click contributes +1 at its timestamp and -1 one period later, so the burst size at any
    click is a running sum.
    """
    clicks = events.filter(
        is_event_type(AD_CLICK) & all_not_null(*SHOPPER_KEY, "ts")
    ).withColumn("time", F.unix_micros("ts"))
    time, burst_size = F.col("time"), F.col("size")
    deltas = (
        clicks.selectExpr(
            *SHOPPER_KEY,
            f"stack(2, time, 1, time + {micros(period)}, -1) AS (time, step)",
        )
        .groupBy(*SHOPPER_KEY, "time")
        .agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("clicks"))
    )
    burst_users = (
        SlicedOrder.of(clicks, SHOPPER_KEY, "time")
        .running(deltas, before=(F.sum, F.col("net")))
        .filter(F.col("clicks") > 0)
        .withColumn("size", F.coalesce("before", F.lit(0)) + F.col("net"))
        .groupBy(*SHOPPER_KEY)
        .agg(
            F.max(burst_size).alias("peak_burst"),
            F.timestamp_micros(F.min(F.when(burst_size >= threshold, time))).alias(
                "first_burst_ts"
            ),
            F.sum(F.when(burst_size >= threshold, F.col("clicks"))).alias(
                "burst_clicks"
            ),
            F.sum("clicks").alias("click_count"),
        )
        .filter(F.col("peak_burst") >= threshold)
    )
    campaign_counts = clicks.groupBy(*SHOPPER_KEY).agg(
        F.count_distinct("campaign_id").alias("campaign_count")
    )
    return burst_users.join(campaign_counts, list(SHOPPER_KEY))
