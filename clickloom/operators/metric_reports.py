"""Reports on stored daily metrics and on the feed that updates them.

A campaign's series has one row per day and metric, so window partition size is bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.domain import (
    CAMPAIGN_KEY,
    CLICK_TO_BASKET,
    CLICKS,
    IMPRESSIONS,
    METRIC_KEY,
    SERIES_KEY,
)
from clickloom.functions.times import DAY, WEEK
from clickloom.operators.joins import join_lookup
from clickloom.operators.ordering import SlicedOrder

_BASELINE_DAYS = 7


def get_metric_series(
    metrics: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each campaign's metrics in an inclusive date range, numbered by date descending, then metric type."""
    series_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(
        F.desc("metric_date"), "metric_type"
    )
    in_range = metrics.filter(F.col("metric_date").between(start_date, end_date))
    return in_range.withColumn("series_position", F.row_number().over(series_window))


def compute_period_totals(
    metrics: DataFrame, today: date, period_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Sum each stored campaign's impressions, clicks and conversions over each trailing period ending `today`."""
    aliases = {
        IMPRESSIONS: "impression_count",
        CLICKS: "click_count",
        CLICK_TO_BASKET: "basket_count",
    }

    def build_totals_struct(days: int) -> Column:
        in_period = F.col("metric_date").between(today - (days - 1) * DAY, today)
        sums = (
            _sum_where(in_period & (F.col("metric_type") == metric)).alias(name)
            for metric, name in aliases.items()
        )
        return F.struct(F.lit(days).alias("period_days"), *sums)

    campaign_totals = metrics.groupBy(*CAMPAIGN_KEY).agg(
        F.array(*map(build_totals_struct, period_days)).alias("periods")
    )
    return campaign_totals.select(*CAMPAIGN_KEY, F.inline("periods"))


def build_leaderboard(metrics: DataFrame, today: date, top: int = 10) -> DataFrame:
    """Return each tenant's top campaigns per metric for the week ending `today`, with their previous week's rank.

    Avoids a full sort of each tenant's campaigns: Spark keeps only the top N rows per task, and the
    previous rank is computed by counting the campaigns that ranked higher.
    """
    group_keys = ["tenant_id", "metric_type"]
    is_current_week = F.col("metric_date") > today - WEEK
    weekly_totals = (
        metrics.filter(F.col("metric_date").between(today - 2 * WEEK + DAY, today))
        .groupBy(*SERIES_KEY)
        .agg(
            _sum_where(is_current_week).alias("week_value"),
            _sum_where(~is_current_week).alias("previous_value"),
        )
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("week_value"), "campaign_id"
    )
    leaders = (
        weekly_totals.filter(F.col("week_value") > 0)
        .withColumn("week_rank", F.row_number().over(rank_window))
        .filter(F.col("week_rank") <= top)
        .groupBy(*group_keys)
        .agg(
            F.collect_list(
                F.struct("week_rank", "campaign_id", "week_value", "previous_value")
            ).alias("leaders")
        )
    )
    value = F.col("previous_value")
    leader_value = F.col("leader.previous_value")
    ranks_higher = (value > leader_value) | (
        (value == leader_value) & (F.col("campaign_id") < F.col("leader.campaign_id"))
    )
    return (
        join_lookup(weekly_totals, leaders, group_keys, "inner")
        .withColumn("leader", F.explode("leaders"))
        .groupBy(*group_keys, "leader")
        .agg(F.count_if(ranks_higher).alias("ahead"))
        .select(
            *group_keys,
            "leader.*",
            F.when(leader_value > 0, F.col("ahead") + 1)
            .cast("int")
            .alias("previous_rank")
        )
    )


def detect_anomalies(
    metrics: DataFrame, min_value: int = 10, factor: int = 3
) -> DataFrame:
    """Return days on which a metric spikes or drops by more than `factor` times relative to the prior 7-day median.

    The greater of the value and the baseline must be at least `min_value`. Missing days and null values
    count as 0. Only the first week of a gap is filled, since after that both value and baseline are 0.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("metric_date")
    metric_date = F.col("metric_date")
    value = F.col("metric_value")
    baseline = F.col("baseline")
    gap_days = F.coalesce(
        F.datediff(F.lead(metric_date).over(series_window), metric_date) - 1, F.lit(0)
    )
    filled_value = F.coalesce(F.when(F.col("offset") == 0, value), F.lit(0))

    def exceeds_threshold(high: Column, low: Column) -> Column:
        return (high >= min_value) & (high > low.cast("decimal(19,0)") * factor)

    return (
        metrics.withColumn("fill", F.least(gap_days, F.lit(_BASELINE_DAYS)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "fill")))
        .withColumns(
            {
                "metric_date": F.date_add(metric_date, "offset"),
                "metric_value": filled_value,
            }
        )
        .withColumn(
            "week",
            F.collect_list(value).over(series_window.rowsBetween(-_BASELINE_DAYS, -1)),
        )
        .filter(F.size("week") == _BASELINE_DAYS)
        .withColumn("baseline", F.get(F.sort_array("week"), _BASELINE_DAYS // 2))
        .withColumn(
            "anomaly",
            F.when(exceeds_threshold(value, baseline), "spike").when(
                exceeds_threshold(baseline, value), "drop"
            ),
        )
        .filter(F.col("anomaly").isNotNull())
        .select(*METRIC_KEY, "metric_value", "baseline", "anomaly")
    )


def compute_update_deltas(updates: DataFrame) -> DataFrame:
    """Convert a feed of running totals into non-zero deltas between consecutive updates, in `update_id` order."""
    totals = updates.select("update_id", *METRIC_KEY, "metric_value")
    return (
        SlicedOrder.of(totals, METRIC_KEY, "update_id")
        .previous(totals.distinct(), "metric_value", "previous")
        .withColumn("delta", F.col("metric_value") - F.coalesce("previous", F.lit(0)))
        .filter(F.col("delta") != 0)
        .drop("previous")
    )


def _sum_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("metric_value"))), F.lit(0))
