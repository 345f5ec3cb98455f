"""Lookup and temporal joins that scale linearly with row count, regardless of key skew.

Unlike a range join, these avoid comparing every pair of rows that share a key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import all_not_null
from clickloom.functions.times import floor_div, micros
from clickloom.operators.ordering import AggregateFn, SlicedOrder

_MAX_BROADCAST_TENANTS = 100_000
_REPEATS_PER_BLOCK = 65_536


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup` using null-safe equality. `lookup` should be unique on `keys`.

    Null-safe keys also force a dedicated shuffle of both sides, the only plan shape in which adaptive
    query execution (AQE) splits skewed partitions. Spark broadcasts `lookup` only if it is small.
    """
    aliases = {key: f"_lookup_{key}" for key in reversed(keys)}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_tenant_setting(
    rows: DataFrame, settings: DataFrame | None, name: str, default: int | None
) -> DataFrame:
    """Add the tenant setting `name`, falling back to `default` if it is null or the tenant is missing.

    Tenant id is a low-cardinality, skewed shuffle key, so the settings are broadcast if a count
    confirms they are small enough.
    """
    fallback = F.lit(default).cast("int")
    if settings is None:
        return rows.withColumn(name, fallback)
    lookup = settings.select("tenant_id", name)
    joined = join_lookup(
        rows,
        F.broadcast(lookup) if lookup.count() <= _MAX_BROADCAST_TENANTS else lookup,
        ["tenant_id"],
    )
    return joined.withColumn(name, F.coalesce(name, fallback))


def repeat_rows(rows: DataFrame, num_repeats: Column, name: str) -> DataFrame:
    """Repeat each row `num_repeats` (> 0) times, numbered from 1 in `name`, in blocks to limit array size."""
    block_start = F.col(name)
    blocks = rows.withColumn(
        name, F.explode(F.sequence(F.lit(1), num_repeats, F.lit(_REPEATS_PER_BLOCK)))
    )
    return blocks.withColumn(
        name,
        F.explode(
            F.sequence(
                block_start, F.least(block_start + _REPEATS_PER_BLOCK - 1, num_repeats)
            )
        ),
    )


def flag_followed_by(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    window: timedelta,
    name: str,
) -> DataFrame:
    """Flag rows that have a candidate with the same non-null keys in (ts, ts + window]."""
    return _flag_within_window(rows, candidates, keys, "unix_micros(ts)", window, name)


def flag_preceded_by(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    window: timedelta,
    name: str,
) -> DataFrame:
    """Flag rows that have a candidate with the same non-null keys in [ts - window, ts)."""
    return _flag_within_window(rows, candidates, keys, "-unix_micros(ts)", window, name)


def _flag_within_window(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_expr: str,
    window: timedelta,
    name: str,
) -> DataFrame:
    """Flag rows that have a matching candidate in (time_expr, time_expr + window].

    Time is split into buckets one window wide. A row matches if the last candidate in its bucket is
    later than it, or the first candidate in the next bucket is within the window. Candidates are thus
    pre-aggregated to two values per key and bucket before the shuffle, and each row needs one lookup.
    """
    window_micros = micros(window)
    if window_micros <= 0:
        raise ValueError(f"The window must be positive, not {window}.")
    bucket = floor_div(time_expr, window_micros)
    bucket_bounds = (
        candidates.filter(all_not_null(*keys, "ts"))
        .selectExpr(*keys, "ts", "explode(array(0, 1)) AS _ahead")
        .groupBy(*keys, (bucket - F.col("_ahead")).alias("_slot"))
        .agg(
            F.expr(f"max(if(_ahead = 0, {time_expr}, NULL)) AS _last_here"),
            F.expr(f"min(if(_ahead = 1, {time_expr}, NULL)) AS _first_ahead"),
        )
    )
    return (
        join_lookup(rows.withColumn("_slot", bucket), bucket_bounds, [*keys, "_slot"])
        .withColumn(
            name,
            F.expr(
                f"(_last_here > {time_expr} OR _first_ahead <= {time_expr} + {window_micros}) IS TRUE"
            ),
        )
        .drop("_slot", "_last_here", "_first_ahead")
    )


def time_sort_key(time: Column, sort_last: Column | bool) -> Column:
    """Build a sort key for `time` that breaks ties by placing `sort_last` rows after the others."""
    return time * 2 + F.lit(sort_last).cast("long")


def asof_join_backward(
    events: DataFrame, keys: Sequence[str], is_left_row: Column, **right_values: Column
) -> DataFrame:
    """Backward as-of join: return rows matching `is_left_row` with the maximum strictly earlier `right_values`.

    Each value is a column that is null for non-candidate rows, usually a struct with `ts` as its first field.
    Rows with a null key or a null `ts` never match on either side.
    """
    return _asof_join(
        events, keys, is_left_row, F.unix_micros("ts"), F.max, right_values
    )


def asof_join_forward(
    events: DataFrame, keys: Sequence[str], is_left_row: Column, **right_values: Column
) -> DataFrame:
    """Forward as-of join: like `asof_join_backward`, but with the minimum strictly later `right_values`."""
    return _asof_join(
        events, keys, is_left_row, -F.unix_micros("ts"), F.min, right_values
    )


def _asof_join(
    events: DataFrame,
    keys: Sequence[str],
    is_left_row: Column,
    time: Column,
    agg_fn: AggregateFn,
    right_values: dict[str, Column],
) -> DataFrame:
    timeline = events.filter(is_left_row | all_not_null(*keys, "ts")).withColumns(
        {
            "_asks": is_left_row,
            "_tick": time_sort_key(F.coalesce(time, F.lit(0)), ~is_left_row),
        }
    )
    aggregations = {
        name: (agg_fn, F.when(~is_left_row, value))
        for name, value in right_values.items()
    }
    return (
        SlicedOrder.of(timeline, keys, "_tick", "seq")
        .running(timeline, **aggregations)
        .filter("_asks")
        .withColumns(
            {name: F.when(all_not_null("ts"), F.col(name)) for name in right_values}
        )
        .drop("_asks", "_tick")
    )
