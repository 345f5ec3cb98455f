"""Build campaign facts and aggregate them into metrics.

There is one fact per impression, one per click, and one more per converted click. A conversion uses
its click's timestamp, so click-to-basket never exceeds clicks in any period.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    ALLOWED_LATENESS,
    ATTRIBUTION_WINDOW,
    CAMPAIGN_KEY,
    CLICK_TO_BASKET,
    CLICKS,
    CONTEXT_FIELDS,
    FACT_TYPES,
    IMPRESSIONS,
    JOURNEY_KEY,
    METRIC_KEY,
    METRIC_TYPES,
)
from clickloom.functions.events import is_on_time, is_event_type, all_not_null
from clickloom.functions.times import utc_date, utc_hour, utc_week
from clickloom.operators.attribution import flag_converted_clicks
from clickloom.operators.joins import flag_followed_by

_EVENT_TYPE_BY_METRIC = {IMPRESSIONS: AD_IMPRESSION, CLICKS: AD_CLICK}


def build_touch_facts(
    events: DataFrame, event_types: Sequence[str] = (AD_IMPRESSION, AD_CLICK)
) -> DataFrame:
    """Filter events to campaign impressions and clicks, and add `metric_type`."""
    touches = events.filter(
        is_event_type(*event_types) & all_not_null(*CAMPAIGN_KEY, "ts")
    )
    return touches.withColumn(
        "metric_type", F.when(is_event_type(AD_CLICK), CLICKS).otherwise(IMPRESSIONS)
    )


def build_conversion_facts(clicks: DataFrame) -> DataFrame:
    """Filter clicks to those flagged as `converted`, and add `metric_type`."""
    return (
        clicks.filter("converted")
        .drop("converted")
        .withColumn("metric_type", F.lit(CLICK_TO_BASKET))
    )


def build_metric_facts(
    events: DataFrame,
    metric_types: Sequence[str] = METRIC_TYPES,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Build the facts for `metric_types`, with `metric_type` and `metric_date` columns."""
    event_types = [
        event_type
        for metric, event_type in _EVENT_TYPE_BY_METRIC.items()
        if metric in metric_types
    ]
    facts = build_touch_facts(events, event_types)
    if CLICK_TO_BASKET in metric_types:
        facts = facts.unionByName(
            build_conversion_facts(flag_converted_clicks(events, window))
        )
    return facts.withColumn("metric_date", utc_date("ts"))


def to_fact_table(facts: DataFrame) -> DataFrame:
    """Project facts to the published fact table schema."""
    fact_types = F.map_from_arrays(
        F.lit(list(FACT_TYPES)), F.lit(list(FACT_TYPES.values()))
    )
    return facts.select(
        "seq", fact_types[F.col("metric_type")].alias("fact_type"), *JOURNEY_KEY, "ts"
    )


def compute_daily_counts(facts: DataFrame) -> DataFrame:
    """Count facts per campaign, UTC day and metric, using the metric store schema."""
    return facts.groupBy(*METRIC_KEY).agg(F.count("*").alias("metric_value"))


def compute_hourly_counts(facts: DataFrame) -> DataFrame:
    """Count facts per campaign, UTC hour and metric, with a running total for each day."""
    return (
        facts.groupBy(
            *CAMPAIGN_KEY,
            "metric_date",
            utc_hour("ts").alias("metric_hour"),
            "metric_type",
        )
        .agg(F.count("*").alias("metric_value"))
        .withColumn(
            "day_to_hour",
            F.sum("metric_value").over(
                Window.partitionBy(*METRIC_KEY).orderBy("metric_hour")
            ),
        )
    )


def compute_conversion_rates(facts: DataFrame) -> DataFrame:
    """Compute click-through and conversion rates per campaign; a rate is null if its denominator is 0."""
    rates = {
        "click_through_rate": F.try_divide("click_count", "impression_count"),
        "conversion_rate": F.try_divide("converted_clicks", "click_count"),
    }
    return facts.groupBy(*CAMPAIGN_KEY).agg(*_fact_count_exprs()).withColumns(rates)


def count_by_context(
    facts: DataFrame, dimensions: Sequence[str] = CONTEXT_FIELDS
) -> DataFrame:
    """Count facts per campaign, context dimension and value; missing values are reported as '(none)'."""
    values = F.array(
        *(F.coalesce(F.col("context")[name], F.lit("(none)")) for name in dimensions)
    )
    entries = F.explode(F.map_from_arrays(F.lit(list(dimensions)), values)).alias(
        "dimension", "dimension_value"
    )
    return (
        facts.select(*CAMPAIGN_KEY, "metric_type", entries)
        .groupBy(*CAMPAIGN_KEY, "dimension", "dimension_value")
        .agg(*_fact_count_exprs())
    )


def count_monthly_customers(facts: DataFrame) -> DataFrame:
    """Count distinct users with impressions, clicks and conversions, per campaign and month."""
    group_keys = [*CAMPAIGN_KEY, "month_start"]
    return (
        facts.withColumn("month_start", F.trunc("metric_date", "month"))
        .groupBy(*group_keys, "user_id")
        .agg(*_fact_count_exprs())
        .groupBy(*group_keys)
        .agg(
            _count_users_with("impression_count").alias("impression_users"),
            _count_users_with("click_count").alias("click_users"),
            _count_users_with("converted_clicks").alias("basket_users"),
        )
    )


def compute_weekly_rollup(events: DataFrame) -> DataFrame:
    """Count impressions, clicks and their distinct users by campaign and week, with subtotals per tenant.

    Events are pre-aggregated to one row per campaign, week and user before the grouping sets expand them.
    """
    count_cols = ("impression_count", "click_count")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    base_grain = [*CAMPAIGN_KEY, "week_start"]
    grains = [base_grain, CAMPAIGN_KEY, ["tenant_id", "week_start"], ["tenant_id"]]
    grain_label = F.concat_ws(
        "_",
        F.when(all_not_null("campaign_id"), "campaign").otherwise("tenant"),
        F.when(all_not_null("week_start"), "week"),
    )
    return (
        build_touch_facts(events)
        .groupBy(*CAMPAIGN_KEY, utc_week("ts").alias("week_start"), "user_id")
        .agg(*_fact_count_exprs())
        .groupingSets([[*keys, "user_id"] for keys in grains], *base_grain, "user_id")
        .agg(*sum_exprs)
        .groupBy(grain_label.alias("grain"), *base_grain)
        .agg(
            *sum_exprs,
            _count_users_with("impression_count").alias("impression_users"),
            _count_users_with("click_count").alias("click_users"),
        )
    )


def compute_lateness_undercount(
    events: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Return the daily metrics that are undercounted when events delayed by more than `lateness` are dropped."""
    on_time = is_on_time(lateness)
    on_time_carts = events.filter(is_event_type(ADD_TO_CART) & on_time)
    conversions = flag_followed_by(
        build_conversion_facts(flag_converted_clicks(events, window)),
        on_time_carts,
        JOURNEY_KEY,
        window,
        "live",
    )
    return (
        build_touch_facts(events)
        .withColumn("live", F.lit(True))
        .unionByName(conversions)
        .withColumn("metric_date", utc_date("ts"))
        .groupBy(*METRIC_KEY)
        .agg(
            F.count("*").alias("archive_value"),
            F.count_if(on_time & F.col("live")).alias("realtime_value"),
        )
        .withColumn("missed", F.col("archive_value") - F.col("realtime_value"))
        .filter(F.col("missed") > 0)
    )


def _fact_count_exprs() -> list[Column]:
    aliases = {
        IMPRESSIONS: "impression_count",
        CLICKS: "click_count",
        CLICK_TO_BASKET: "converted_clicks",
    }
    return [
        F.count_if(F.col("metric_type") == metric).alias(name)
        for metric, name in aliases.items()
    ]


def _count_users_with(count_col: str) -> Column:
    """Count non-null users whose `count_col` is positive. Assumes one row per user in each group."""
    return F.count_if(all_not_null("user_id") & (F.col(count_col) > 0))
