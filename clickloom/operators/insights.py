"""Answer a table of insight requests in one batch.

A request specifies a tenant, campaign, metric and inclusive date range; a null bound is open-ended.
The recent store holds daily event counts and returns their sum. The archive holds raw events and
returns the distinct customer count. Every join key includes the tenant.

Requests and events can be skewed toward the same campaign, so they are never joined directly.
Requests are deduplicated into queries, and events are pre-aggregated into tables bounded by the
number of dates. Each range is computed from running totals, with one lookup per endpoint.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.domain import (
    ATTRIBUTION_WINDOW,
    METRIC_KEY,
    METRIC_TYPES,
    RECENT_DAYS,
    SERIES_KEY,
)
from clickloom.functions.events import all_not_null
from clickloom.functions.sketches import build_hll_sketch
from clickloom.functions.times import DAY
from clickloom.operators.audience import count_return_visits
from clickloom.operators.joins import join_lookup
from clickloom.operators.metrics import compute_daily_counts, build_metric_facts
from clickloom.operators.ranges import (
    OPEN_END,
    OPEN_START,
    with_running_totals,
    sum_over_date_ranges,
)
from clickloom.operators.routing import (
    HISTORICAL,
    RECENT,
    RoutingRule,
    by_end,
    route_expr,
    with_cutoff_date,
)
from clickloom.operators.scoping import prune_events_for_requests, filter_by_date_range
from clickloom.runtime import materialize

QUERY_KEY = (*SERIES_KEY, "start_date", "end_date")

# Sketches are pre-merged into aligned blocks of these sizes, in days, so each range needs only a few.
_BLOCK_DAYS = (1, 4, 16, 64, 256)


def answer_requests(
    requests: DataFrame,
    metrics: DataFrame,
    events: DataFrame,
    today: date,
    recent_days: int = RECENT_DAYS,
    *,
    metric_types: Sequence[str] = METRIC_TYPES,
    rule: RoutingRule = by_end,
    settings: DataFrame | None = None,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Return the requests for `metric_types` with the `route` chosen by `rule` and that store's `answer`."""
    routed = with_cutoff_date(
        _filter_by_metric_type(requests, metric_types), today, recent_days, settings
    )
    routed = routed.withColumn("route", route_expr(rule)).drop("cutoff_date")
    recent, historical = (
        routed.filter(F.col("route") == name) for name in (RECENT, HISTORICAL)
    )
    answers = _sum_metrics_in_range(recent, metrics).unionByName(
        _count_customers_in_range(historical, events, metric_types, window)
    )
    return _join_answers(routed, answers)


def answer_from_store(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Answer every request for a known metric with the sum of its stored daily counts, without routing."""
    requests = _filter_by_metric_type(requests, METRIC_TYPES)
    return _join_answers(requests, _sum_metrics_in_range(requests, metrics))


def answer_from_archive(
    requests: DataFrame, events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Answer every request for a known metric with its exact distinct customer count, without routing."""
    requests = _filter_by_metric_type(requests, METRIC_TYPES)
    return _join_answers(
        requests, _count_customers_in_range(requests, events, METRIC_TYPES, window)
    )


def answer_from_both(
    requests: DataFrame,
    metrics: DataFrame,
    events: DataFrame,
    today: date,
    recent_days: int = RECENT_DAYS,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Answer requests with event counts: `archive_part` before the cutoff plus `recent_part` on or after it."""
    cutoff = today - recent_days * DAY
    requests = _filter_by_metric_type(requests, METRIC_TYPES)
    is_historical = F.col("metric_date") < cutoff
    value = F.col("metric_value")
    historical_events = prune_events_for_requests(
        filter_by_date_range(events, None, cutoff - DAY, window), requests, window
    )
    daily_counts = compute_daily_counts(
        build_metric_facts(historical_events, window=window).filter(is_historical)
    )
    daily_counts = daily_counts.unionByName(
        metrics.filter(~is_historical).select(*daily_counts.columns)
    )
    subtotals = sum_over_date_ranges(
        requests,
        daily_counts,
        SERIES_KEY,
        "metric_date",
        archive_part=F.when(is_historical, value),
        recent_part=F.when(~is_historical, value),
    )
    return _join_answers(requests, subtotals).withColumn(
        "answer", F.col("archive_part") + F.col("recent_part")
    )


def build_daily_customer_sketches(facts: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of customers per campaign, day and metric."""
    return (
        facts.filter(all_not_null("user_id"))
        .groupBy(*METRIC_KEY)
        .agg(build_hll_sketch("user_id").alias("sketch"))
    )


def estimate_customers(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate each request's distinct `customers` using only the daily sketches."""
    requests = _filter_by_metric_type(requests, METRIC_TYPES)
    daily_sketches = sketches.withColumn("day", F.unix_date("metric_date"))
    stored_bounds = daily_sketches.groupBy(*SERIES_KEY).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    clamped_bounds = {
        "first": F.greatest("first", F.unix_date("start_date")),
        "last": F.least("last", F.unix_date("end_date")),
    }
    queries = join_lookup(
        requests.select(*QUERY_KEY).distinct(), stored_bounds, SERIES_KEY, "inner"
    ).withColumns(clamped_bounds)

    range_key = [*SERIES_KEY, "first", "last"]
    block_sketches = (
        daily_sketches.withColumn("days", F.explode(F.lit(list(_BLOCK_DAYS))))
        .groupBy(
            *SERIES_KEY, "days", F.floor(F.col("day") / F.col("days")).alias("block")
        )
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    estimates = (
        join_lookup(
            _split_into_aligned_blocks(queries.select(*range_key).distinct()),
            block_sketches,
            [*SERIES_KEY, "days", "block"],
            "inner",
        )
        .groupBy(*range_key)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
    )
    return _join_answers(
        requests,
        join_lookup(queries, estimates, range_key, "inner").select(
            *QUERY_KEY, "customers"
        ),
    )


def _filter_by_metric_type(
    requests: DataFrame, metric_types: Sequence[str]
) -> DataFrame:
    return requests.filter(F.col("metric_type").isin(*metric_types))


def _join_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join answers to requests on the query key, filling missing values with 0."""
    return join_lookup(requests, answers, QUERY_KEY).fillna(
        0, [name for name in answers.columns if name not in QUERY_KEY]
    )


def _split_into_aligned_blocks(date_ranges: DataFrame) -> DataFrame:
    """Split each inclusive range from `first` to `last` into maximal aligned blocks, one row per block."""

    def build_blocks_sql(block_days: int, parent_days: int | None) -> str:
        start_block = f"ceil(first / {block_days})"
        end_block = f"floor((last + 1) / {block_days})"
        block_ids = f"if({start_block} < {end_block}, sequence({start_block}, {end_block} - 1), array())"
        if parent_days:
            parent_start = (
                f"floor(block * {block_days} / {parent_days}) * {parent_days}"
            )
            block_ids = f"filter({block_ids}, block -> {parent_start} < first OR {parent_start} + {parent_days} > last + 1)"
        return f"transform({block_ids}, block -> struct({block_days} AS days, block))"

    level_exprs = map(build_blocks_sql, _BLOCK_DAYS, [*_BLOCK_DAYS[1:], None])
    return date_ranges.selectExpr("*", f"inline(concat({', '.join(level_exprs)}))")


def _sum_metrics_in_range(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    return sum_over_date_ranges(
        requests, metrics, SERIES_KEY, "metric_date", answer=F.col("metric_value")
    )


def _count_customers_in_range(
    requests: DataFrame,
    events: DataFrame,
    metric_types: Sequence[str],
    window: timedelta,
) -> DataFrame:
    """Compute the exact distinct user count for each query.

    A user is counted on their first active day in the range, i.e. when their previous active day is
    before the start date. A running total over previous active days counts these first visits per
    start date and day, and a second running total over days gives the count for each range.
    """
    visits = count_return_visits(
        build_metric_facts(
            prune_events_for_requests(events, requests, window), metric_types, window
        ),
        SERIES_KEY,
    )
    day = F.unix_date("metric_date")
    day_before_start = F.coalesce(F.unix_date("start_date") - 1, F.lit(OPEN_START))
    previous_day = F.coalesce(F.unix_date("previous_date"), F.lit(OPEN_START))
    visits = materialize(
        visits.select(*SERIES_KEY, day, previous_day, "users").toDF(
            *SERIES_KEY, "day", "eve", "answer"
        )
    )
    queries = requests.select(*QUERY_KEY).distinct().withColumn("eve", day_before_start)

    active_days = visits.select(*SERIES_KEY, "day").distinct()
    start_day_pairs = (
        queries.select(*SERIES_KEY, "eve")
        .distinct()
        .join(active_days, list(SERIES_KEY))
        .filter("eve < day")
    )
    first_visits = with_running_totals(
        start_day_pairs, visits, [*SERIES_KEY, "day"], "eve", ["answer"]
    )
    range_ends = queries.withColumn(
        "day", F.coalesce(F.unix_date("end_date"), F.lit(OPEN_END))
    )
    return with_running_totals(
        range_ends, first_visits, [*SERIES_KEY, "eve"], "day", ["answer"]
    ).select(*QUERY_KEY, "answer")
