"""Filter reads by tenant, campaign and date range, using predicates that can be pushed down to the scan."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.domain import CAMPAIGN_KEY
from clickloom.functions.times import DAY, utc_midnight

# Maximum number of 8-byte campaign hashes to broadcast.
_MAX_BROADCAST_CAMPAIGNS = 1_000_000
# When pruning events for requests, a start or end date outside this range is treated as unbounded.
_PRUNABLE_DATE_RANGE = (date(1900, 1, 1), date(9000, 1, 1))


def filter_by_tenant(df: DataFrame, tenant_id: str) -> DataFrame:
    """Return one tenant's rows. A missing `tenant_id` raises ValueError rather than selecting all tenants."""
    if not tenant_id:
        raise ValueError("A tenant is required.")
    return df.filter(F.col("tenant_id") == tenant_id)


def filter_by_date_range(
    events: DataFrame,
    start_date: date | None,
    end_date: date | None,
    overhang: timedelta = timedelta(0),
) -> DataFrame:
    """Filter events to an inclusive UTC date range, with the end extended by `overhang`. None means unbounded.

    If the archive's partition column `dt` is present, it is also filtered to enable partition pruning.
    """
    is_partitioned = "dt" in events.columns
    events = events.filter(F.col("ts").isNotNull())
    if start_date is not None:
        events = events.filter(F.col("ts") >= utc_midnight(start_date))
        events = events.filter(F.col("dt") >= start_date) if is_partitioned else events
    if end_date is not None and date.max - end_date > overhang + DAY:
        end_ts = utc_midnight(end_date) + DAY + overhang
        events = events.filter(F.col("ts") < end_ts)
        events = (
            events.filter(F.col("dt") <= (end_ts - timedelta.resolution).date())
            if is_partitioned
            else events
        )
    return events


def prune_events_for_requests(
    events: DataFrame, requests: DataFrame, overhang: timedelta = timedelta(0)
) -> DataFrame:
    """Pre-filter events to those that `requests` may need. The result can still include unneeded events.

    The min/max requested tenants and dates prune the scan. If there are few enough requests, a
    broadcast semi-join also drops other campaigns' events before any shuffle.
    """

    def build_date_bound(column: str, agg_fn):
        is_prunable = F.coalesce(
            F.col(column).between(*_PRUNABLE_DATE_RANGE), F.lit(False)
        )
        return F.when(F.every(is_prunable), agg_fn(column))

    request_count, min_tenant, max_tenant, start_date, end_date = requests.agg(
        F.count("*"),
        F.min("tenant_id"),
        F.max("tenant_id"),
        build_date_bound("start_date", F.min),
        build_date_bound("end_date", F.max),
    ).first()
    events = filter_by_date_range(events, start_date, end_date, overhang).filter(
        F.col("tenant_id").between(min_tenant, max_tenant)
    )
    if request_count > _MAX_BROADCAST_CAMPAIGNS:
        return events
    campaign_hashes = requests.select(F.xxhash64(*CAMPAIGN_KEY).alias("_campaign"))
    return events.join(
        F.broadcast(campaign_hashes),
        F.xxhash64(*CAMPAIGN_KEY) == F.col("_campaign"),
        "left_semi",
    )
