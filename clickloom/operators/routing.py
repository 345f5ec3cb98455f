"""Validate insight requests and route them to the recent or historical store."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.domain import METRIC_TYPES, RECENT_DAYS
from clickloom.functions.events import is_null_or_empty
from clickloom.operators.joins import with_tenant_setting

RECENT = "recent"
HISTORICAL = "historical"

# Takes the recent store's earliest date and returns a predicate that is true for requests routed to that store.
RoutingRule = Callable[[Column], Column]


def by_end(cutoff: Column) -> Column:
    """Route to the recent store if `end_date` is null or on or after the cutoff, regardless of `start_date`."""
    return F.col("end_date").isNull() | (F.col("end_date") >= cutoff)


def by_span(cutoff: Column) -> Column:
    """Route to the recent store only if it covers the entire date range."""
    return (
        by_end(cutoff)
        & F.col("start_date").isNotNull()
        & (F.col("start_date") >= cutoff)
    )


def route_expr(rule: RoutingRule) -> Column:
    """Build an expression for the store selected by `rule`. Requires a `cutoff_date` column."""
    return F.when(rule(F.col("cutoff_date")), RECENT).otherwise(HISTORICAL)


def with_cutoff_date(
    df: DataFrame,
    today: date,
    recent_days: int = RECENT_DAYS,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Add `cutoff_date`, the first day of the recent window. A per-tenant setting overrides `recent_days`."""
    with_recent_days = with_tenant_setting(df, settings, "recent_days", recent_days)
    return with_recent_days.withColumn(
        "cutoff_date", F.date_sub(F.lit(today), "recent_days")
    ).drop("recent_days")


def compare_routes(
    requests: DataFrame, today: date, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Return each request's route under both rules, and the number of days that routing by end date would miss."""
    routes_match = F.col("route_by_end") == F.col("route_by_span")
    return (
        with_cutoff_date(requests, today, recent_days)
        .withColumns(
            {"route_by_end": route_expr(by_end), "route_by_span": route_expr(by_span)}
        )
        .withColumn(
            "uncovered_days",
            F.when(routes_match, 0).otherwise(F.datediff("cutoff_date", "start_date")),
        )
        .select("request_id", "route_by_end", "route_by_span", "uncovered_days")
    )


def validate_insight_requests(
    requests: DataFrame, settings: DataFrame | None = None
) -> DataFrame:
    """Add each request's `range_days` and the first `reject_reason` that applies, if any."""
    range_days = F.col("range_days")
    reject_reason = (
        F.when(is_null_or_empty("tenant_id"), "missing_tenant")
        .when(F.coalesce(F.trim("campaign_id"), F.lit("")) == "", "empty_campaign")
        .when(
            ~F.coalesce(F.col("metric_type").isin(*METRIC_TYPES), F.lit(False)),
            "unknown_metric",
        )
        .when(range_days <= 0, "reversed_range")
        .when(range_days > F.col("max_range_days"), "range_too_long")
    )
    return (
        with_tenant_setting(requests, settings, "max_range_days", None)
        .withColumn("range_days", F.datediff("end_date", "start_date") + 1)
        .withColumn("reject_reason", reject_reason)
        .drop("max_range_days")
    )
