"""Predicates for filtering and validating events."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.domain import AD_CLICK, AD_IMPRESSION, ALLOWED_LATENESS, EVENT_TYPES
from clickloom.functions.times import micros


def is_event_type(*event_types: str) -> Column:
    """Check whether an ad event's type exactly matches one of `event_types`; null if the type is null."""
    return F.col("event_type").isin(*event_types)


def is_action(action: str) -> Column:
    """Check whether a shopper event's untrimmed type matches `action`, ignoring case; false if the type is null."""
    return F.coalesce(
        F.col("event_type").rlike(rf"(?iu)\A\Q{action}\E\z"), F.lit(False)
    )


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_null_or_empty(column: str) -> Column:
    """Check whether a string column is null or empty."""
    return F.expr(f"`{column}` IS NULL OR `{column}` = ''")


def is_on_time(lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether an event arrived in the log at most `lateness` after its event time."""
    return F.expr(f"unix_micros(arrival_ts) - unix_micros(ts) <= {micros(lateness)}")


def ad_event_reject_reason() -> Column:
    """Return the first validation failure for a typed ad event, or null if it is valid."""
    return (
        F.when(is_null_or_empty("tenant_id"), "missing_tenant")
        .when(is_null_or_empty("user_id"), "missing_user")
        .when(F.col("ts").isNull(), "missing_time")
        .when(
            F.col("event_type").isNull() | ~is_event_type(*EVENT_TYPES), "unknown_type"
        )
        .when(
            is_event_type(AD_IMPRESSION, AD_CLICK) & is_null_or_empty("campaign_id"),
            "missing_campaign",
        )
    )
