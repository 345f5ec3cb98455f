"""Forecast next week's daily impressions for every active campaign.

A forecast is the campaign's recent level times its tenant's day-of-week seasonality. The level is
the square of an exponentially weighted mean of square roots. This approximates the median of bursty
counts, which keeps the absolute error low.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.domain import AD_IMPRESSION, CAMPAIGN_KEY
from clickloom.functions.times import DAY, WEEK, utc_date
from clickloom.operators.attribution import filter_campaign_events
from clickloom.operators.joins import join_lookup
from clickloom.operators.scoping import filter_by_date_range
from clickloom.runtime import materialize
from clickloom.sources.tables import write_table

_DAILY_DECAY = 0.8
# Additive smoothing for each weekday's mean impressions, which keeps a small tenant's seasonality nearly flat.
_WEEKDAY_PRIOR = 10


def forecast_impressions(
    events: DataFrame, first_day: date, output_dir: str
) -> DataFrame:
    """Forecast the seven days starting at `first_day` from all earlier days, including each day's `actual` count.

    A campaign is active if it had an impression in the previous week. Writes `forecasts` and `error` to the
    new directory `output_dir`. The `error` table also covers a seasonal naive baseline that repeats the previous week.
    """
    impressions = filter_campaign_events(
        filter_by_date_range(events, None, first_day + WEEK - DAY), AD_IMPRESSION
    )
    offset = F.datediff(utc_date("ts"), F.lit(first_day)).alias("offset")
    daily_counts = materialize(impressions.groupBy(*CAMPAIGN_KEY, offset).count())

    offset, count = F.col("offset"), F.col("count")
    observed = (
        daily_counts.filter(offset >= -WEEK.days)
        .groupBy(*CAMPAIGN_KEY, F.pmod(offset, F.lit(WEEK.days)).alias("offset"))
        .agg(
            F.sum(F.when(offset >= 0, count)).alias("actual"),
            F.sum(F.when(offset < 0, count)).alias("week_before"),
        )
    )
    forecasts = (
        _forecast_daily_counts(daily_counts.filter(offset < 0))
        .join(observed, [*CAMPAIGN_KEY, "offset"], "left")
        .fillna(0, ["actual", "week_before"])
        .withColumn("forecast_date", F.date_add(F.lit(first_day), offset))
        .select(*CAMPAIGN_KEY, "forecast_date", "actual", "forecast", "week_before")
    )
    forecasts = write_table(forecasts, f"{output_dir}/forecasts")
    prediction_cols = {
        "absolute_error": "forecast",
        "baseline_absolute_error": "week_before",
    }
    error_exprs = (
        F.sum(F.abs(F.col(column) - F.col("actual"))).alias(metric)
        for metric, column in prediction_cols.items()
    )
    write_table(forecasts.agg(*error_exprs), f"{output_dir}/error")
    return forecasts.drop("week_before")


def _forecast_daily_counts(history: DataFrame) -> DataFrame:
    """Compute each active campaign's `forecast` for day offsets 0 to 6 from its counts at negative offsets."""
    offset, count = F.col("offset"), F.col("count")
    weekday = F.pmod(offset, F.lit(WEEK.days))

    def smoothed_weekday_mean(day: int) -> Column:
        # The history may include a partial week, so some weekdays occur more often than others.
        occurrences = F.greatest(F.floor((day - F.min(offset)) / WEEK.days), F.lit(1))
        return (
            F.sum(F.when(weekday == day, count).otherwise(0)) / occurrences
            + _WEEKDAY_PRIOR
        )

    seasonality = history.groupBy("tenant_id").agg(
        F.array(*map(smoothed_weekday_mean, range(WEEK.days))).alias("pattern")
    )

    decay = F.lit(_DAILY_DECAY)
    weighted_sqrt_sum = F.sum(
        F.sqrt(count / F.get("pattern", weekday)) * F.pow(decay, -offset - 1)
    )
    # Weight every day since the campaign's first impression, including days with no impressions.
    total_weight = (1 - F.pow(decay, -F.min(offset))) / (1 - decay)
    return (
        join_lookup(history, seasonality, ["tenant_id"], "inner")
        .groupBy(*CAMPAIGN_KEY, "pattern")
        .agg(
            ((weighted_sqrt_sum / total_weight) ** 2).alias("level"),
            F.max(offset).alias("last_active"),
        )
        .filter(F.col("last_active") >= -WEEK.days)
        .select(
            *CAMPAIGN_KEY, "level", F.posexplode("pattern").alias("offset", "weight")
        )
        .select(
            *CAMPAIGN_KEY,
            "offset",
            F.round(F.col("level") * F.col("weight"), 3).alias("forecast"),
        )
    )
