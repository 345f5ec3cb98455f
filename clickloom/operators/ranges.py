"""Aggregate over date ranges using prefix sums instead of a range join.

The key with the most daily rows may also have many ranges. Both counts are bounded by the number of
calendar days, and the cost here is proportional to their sum, whereas a join would cost their product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sentinel epoch days for an unbounded start or end.
OPEN_START, OPEN_END = -(2**31), 2**31 - 1


def with_running_totals(
    query_points: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add per-key running totals of the `measures` in `values`, up to and including each query point's `order_col`."""
    combined = query_points.withColumn("_is_mark", F.lit(True))
    combined = combined.unionByName(
        values.select(*keys, order_col, *measures), allowMissingColumns=True
    )
    running_window = Window.partitionBy(*keys).orderBy(order_col)
    totals = {
        name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
        for name in measures
    }
    return combined.withColumns(totals).filter("_is_mark").drop("_is_mark")


def sum_over_date_ranges(
    ranges: DataFrame,
    daily_values: DataFrame,
    keys: Sequence[str],
    date_col: str,
    **measures: Column
) -> DataFrame:
    """Sum the `measures` of `daily_values` for each distinct combination of `keys`, `start_date` and `end_date`.

    Bounds are inclusive, null means unbounded, and reversed ranges are dropped.
    """
    exclusive_start = F.coalesce(F.unix_date("start_date") - 1, F.lit(OPEN_START))
    inclusive_end = F.coalesce(F.unix_date("end_date"), F.lit(OPEN_END))
    valid_ranges = (
        ranges.select(*keys, "start_date", "end_date")
        .filter(exclusive_start < inclusive_end)
        .distinct()
    )
    endpoints = valid_ranges.select(
        "*",
        F.stack(F.lit(2), exclusive_start, F.lit(-1), inclusive_end, F.lit(1)).alias(
            "_day", "_sign"
        ),
    )
    values = daily_values.withColumns({"_day": F.unix_date(date_col), **measures})
    totals = with_running_totals(endpoints, values, keys, "_day", list(measures))
    return totals.groupBy(*valid_ranges.columns).agg(
        *(F.sum(F.col(name) * F.col("_sign")).alias(name) for name in measures)
    )
