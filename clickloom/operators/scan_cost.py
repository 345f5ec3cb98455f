"""Estimate how much of the archive a request would scan before running it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    CLICK_TO_BASKET,
    CLICKS,
    IMPRESSIONS,
)
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.functions.times import utc_date, utc_hour
from clickloom.operators.joins import join_lookup
from clickloom.operators.ranges import sum_over_date_ranges
from clickloom.runtime import materialize

_EVENT_TYPES_BY_METRIC = {
    IMPRESSIONS: [AD_IMPRESSION],
    CLICKS: [AD_CLICK],
    CLICK_TO_BASKET: [AD_CLICK, ADD_TO_CART],
}
# The default scan budget is the archive's row count divided by this value.
_DEFAULT_BUDGET_DIVISOR = 20


def scan_costs(
    requests: DataFrame, events: DataFrame, budget_rows: int | None = None
) -> DataFrame:
    """Add `partition_count`, `scan_rows` and an `over_budget` flag to each request.

    A partition holds the archived events for one tenant, UTC hour and event type. A request scans the
    partitions in its date range for the event types its metric needs, regardless of campaign. The
    budget defaults to 5% of the archive's rows. A request that matches no partitions has zero cost.
    """
    archived_events = events.filter((F.col("tenant_id") != "") & all_not_null("ts"))
    partition_sizes = archived_events.groupBy(
        "tenant_id", "event_type", utc_date("ts").alias("day"), utc_hour("ts")
    ).count()
    size_aggs = F.count("*").alias("partitions"), F.sum("count").alias("rows")
    daily_stats = materialize(
        partition_sizes.groupBy("tenant_id", "event_type", "day").agg(*size_aggs)
    )
    if budget_rows is None:
        budget_rows = (
            daily_stats.agg(F.sum("rows")).first()[0] or 0
        ) // _DEFAULT_BUDGET_DIVISOR

    metric_types = F.array(
        *(
            F.when(is_event_type(*event_types), metric)
            for metric, event_types in _EVENT_TYPES_BY_METRIC.items()
        )
    )
    daily_metric_stats = daily_stats.withColumn(
        "metric_type", F.explode(F.array_compact(metric_types))
    )
    keys = ["tenant_id", "metric_type"]
    costs = sum_over_date_ranges(
        requests,
        daily_metric_stats,
        keys,
        "day",
        partition_count=F.col("partitions"),
        scan_rows=F.col("rows"),
    )
    with_costs = join_lookup(requests, costs, [*keys, "start_date", "end_date"]).fillna(
        0, ["partition_count", "scan_rows"]
    )
    return with_costs.withColumn("over_budget", F.col("scan_rows") > budget_rows)
