"""Session reports: engagement, timeout sensitivity, concurrency and top paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    PRODUCT_VIEW,
    SESSION_GAP,
    SESSION_KEY,
)
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.functions.times import (
    HOUR,
    MINUTE,
    floor_div,
    from_epoch_millis,
    to_millis,
    utc_date,
)
from clickloom.operators.joins import join_lookup
from clickloom.operators.ordering import SlicedOrder
from clickloom.operators.sessions import sessionize_shopper_events
from clickloom.runtime import materialize

PATH_LETTERS = {AD_IMPRESSION: "I", AD_CLICK: "C", PRODUCT_VIEW: "V", ADD_TO_CART: "B"}


def compute_daily_engagement(events: DataFrame) -> DataFrame:
    """Aggregate sessions, users, bounces and active time by UTC session start date.

    The median is exact. It is computed from a histogram with one row per date and distinct
    active time in milliseconds.
    """
    active_ms = F.col("session_end") - F.col("session_start") - to_millis(SESSION_GAP)
    previous_date = F.lag("session_date").over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    histogram = materialize(
        sessionize_shopper_events(events)
        .withColumn("start_ts", from_epoch_millis("session_start"))
        .withColumn("session_date", utc_date("start_ts"))
        .withColumn("first_of_day", ~previous_date.eqNullSafe(F.col("session_date")))
        .groupBy("session_date", active_ms.alias("active_ms"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("first_of_day").alias("users"),
            F.count_if(F.col("event_count") == 1).alias("bounces"),
            F.count_if(F.col("click_count") > 0).alias("clicked"),
        )
    )
    daily_totals = histogram.groupBy("session_date").agg(
        F.sum("sessions").alias("session_count"),
        F.sum("users").alias("user_count"),
        F.sum("bounces").alias("bounce_count"),
        F.sum("clicked").alias("click_sessions"),
        (F.sum(F.col("active_ms") * F.col("sessions")) / F.sum("sessions")).alias(
            "mean_active_ms"
        ),
    )
    cumulative_histogram = SlicedOrder.of(
        histogram, ["session_date"], "active_ms"
    ).running(histogram, shorter=(F.sum, F.col("sessions")))
    median_offset = floor_div("session_count + 1", 2) - F.coalesce("shorter", F.lit(0))
    return (
        join_lookup(cumulative_histogram, daily_totals, ["session_date"], "inner")
        .filter(median_offset.between(1, F.col("sessions")))
        .select(*daily_totals.columns, F.col("active_ms").alias("median_active_ms"))
    )


def compute_gap_sensitivity(
    events: DataFrame, gap_minutes: Sequence[int] = (5, 15, 30, 60, 120)
) -> DataFrame:
    """Compute session counts and lengths for each inactivity timeout.

    Events are scanned once: sessions are built for the shortest timeout, then merged for the longer ones.
    """
    min_gap = min(gap_minutes) * MINUTE
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    is_start = F.col("idle_ms").isNull() | (
        F.col("idle_ms") > F.col("gap_minutes").cast("long") * to_millis(MINUTE)
    )
    user_gap_window = Window.partitionBy("user_id", "gap_minutes").orderBy(
        "session_start"
    )
    totals = (
        sessionize_shopper_events(events, min_gap)
        .withColumn("last_time", F.col("session_end") - to_millis(min_gap))
        .withColumn(
            "idle_ms",
            F.try_subtract("session_start", F.lag("last_time").over(user_window)),
        )
        .withColumn("gap_minutes", F.explode(F.lit(list(gap_minutes))))
        .withColumn("session_no", F.count_if(is_start).over(user_gap_window))
        .groupBy("user_id", "gap_minutes", "session_no")
        .agg(
            F.sum("event_count").alias("events"),
            (F.max("last_time") - F.min("session_start")).alias("active_ms"),
        )
        .groupBy("gap_minutes")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("events") == 1).alias("bounce_count"),
            F.sum("active_ms").alias("total_active_ms"),
            F.max("events").alias("max_events"),
        )
    )
    gaps = events.sparkSession.tvf.explode(F.lit(list(gap_minutes))).toDF("gap_minutes")
    return gaps.join(totals, "gap_minutes", "left").fillna(0)


def compute_hourly_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent sessions for each hour with an open session.

    Starts and ends are aggregated to a net change per millisecond, which bounds the rows per hour.
    The running sum is partitioned by hour, and finding each hour's initial concurrency takes only
    one row per hour.
    """
    hour_ms = to_millis(HOUR)
    boundaries = F.stack(
        F.lit(2), "session_start", F.lit(1), "session_end", F.lit(-1)
    ).alias("time", "step")
    hourly = (
        sessions.select(boundaries)
        .groupBy("time")
        .agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("opened"))
        .withColumn("hour", floor_div("time", hour_ms))
        .withColumn(
            "rise", F.sum("net").over(Window.partitionBy("hour").orderBy("time"))
        )
        .groupBy("hour")
        .agg(
            F.sum("net").alias("net"),
            F.sum("opened").alias("opened"),
            # Carried-over concurrency counts toward the peak unless it changes exactly on the hour.
            F.greatest(F.max("rise"), F.when(F.min("time") % hour_ms != 0, 0)).alias(
                "rise"
            ),
        )
    )
    hour = F.col("hour")
    filled_hour = F.col("filled_hour")
    hour_window = Window.orderBy("hour")
    last_hour_to_fill = F.when(F.col("level") > 0, F.col("next_hour") - 1).otherwise(
        hour
    )
    return (
        hourly.withColumns(
            {
                "level": F.sum("net").over(hour_window),
                "next_hour": F.lead("hour").over(hour_window),
            }
        )
        .withColumn("filled_hour", F.explode(F.sequence(hour, last_hour_to_fill)))
        .select(
            from_epoch_millis(f"try_multiply(filled_hour, {hour_ms})").alias(
                "hour_start"
            ),
            F.when(filled_hour == hour, F.col("opened")).otherwise(0).alias("opened"),
            (
                F.col("level")
                + F.when(filled_hour == hour, F.col("rise") - F.col("net")).otherwise(0)
            ).alias("peak_open"),
        )
        .filter(F.col("peak_open") > 0)
    )


def get_top_paths(
    events: DataFrame, top: int = 20, short_steps: int = 256
) -> DataFrame:
    """Return each tenant's most common paths, encoded as letters with consecutive repeats collapsed.

    Path length is unbounded, so a path of more than `short_steps` steps is built only if it could
    rank in the top N: the number of sessions with its length must be at least the session count of
    the Nth-ranked short path, if there is one.
    """
    steps = materialize(_extract_path_steps(events))
    path_lengths = steps.groupBy(*SESSION_KEY).agg(F.count("*").alias("length"))
    long_sessions = materialize(path_lengths.filter(F.col("length") > short_steps))
    top_paths = materialize(
        _rank_paths(
            _count_paths(join_lookup(steps, long_sessions, SESSION_KEY, "left_anti")),
            top,
        )
    )

    thresholds = top_paths.filter(F.col("path_rank") == top).select(
        "tenant_id", F.col("session_count").alias("bar")
    )
    length_counts = join_lookup(
        long_sessions.groupBy("tenant_id", "length").count(), thresholds, ["tenant_id"]
    )
    candidate_lengths = length_counts.filter("bar IS NULL OR count >= bar")
    if not candidate_lengths.isEmpty():
        candidate_sessions = join_lookup(
            long_sessions, candidate_lengths, ["tenant_id", "length"], "left_semi"
        )
        long_paths = _count_long_paths(
            join_lookup(steps, candidate_sessions, SESSION_KEY, "left_semi"),
            short_steps,
        )
        top_paths = _rank_paths(
            top_paths.drop("path_rank").unionByName(long_paths), top
        )

    tenant_totals = (
        steps.filter("previous IS NULL")
        .groupBy("tenant_id")
        .agg(F.count("*").alias("all_sessions"))
    )
    share = F.col("session_count") / F.col("all_sessions")
    return top_paths.join(tenant_totals, "tenant_id").select(
        "tenant_id", "path_rank", "path", "session_count", share.alias("session_share")
    )


def _extract_path_steps(events: DataFrame) -> DataFrame:
    """Encode events as letters and drop consecutive repeats; `previous` is null for a session's first step."""
    letter_map = F.map_from_arrays(
        F.lit(list(PATH_LETTERS)), F.lit(list(PATH_LETTERS.values()))
    )
    encoded = events.filter(
        is_event_type(*PATH_LETTERS) & all_not_null(*SESSION_KEY, "ts")
    ).select(
        *SESSION_KEY,
        "seq",
        F.unix_micros("ts").alias("time"),
        letter_map[F.col("event_type")].alias("letter"),
    )
    with_previous = SlicedOrder.of(encoded, SESSION_KEY, "time", "seq").previous(
        encoded, "letter", "previous"
    )
    return with_previous.filter(~F.col("letter").eqNullSafe(F.col("previous")))


def _count_paths(
    steps: DataFrame, order_by: Sequence[str] = ("time", "seq")
) -> DataFrame:
    paths = steps.groupBy(*reversed(SESSION_KEY)).agg(
        _path_string_expr(order_by).alias("path")
    )
    return paths.groupBy("tenant_id", "path").agg(F.count("*").alias("session_count"))


def _count_long_paths(steps: DataFrame, chunk_size: int) -> DataFrame:
    """Count long paths, building each in parallel chunks so that no task holds more than the path string."""
    numbered_steps = SlicedOrder.of(steps, SESSION_KEY, "time", "seq").position(
        steps, "place"
    )
    chunks = numbered_steps.groupBy(
        *SESSION_KEY, floor_div("place", chunk_size).alias("piece")
    )
    return _count_paths(
        chunks.agg(_path_string_expr(["place"]).alias("letter")), ["piece"]
    )


def _path_string_expr(order_by: Sequence[str]) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "letter")))["letter"], ""
    )


def _rank_paths(paths: DataFrame, top: int) -> DataFrame:
    """Keep each tenant's top N paths; Spark applies the limit in every task before the shuffle."""
    rank_window = Window.partitionBy("tenant_id").orderBy(
        F.desc("session_count"), "path"
    )
    return paths.withColumn("path_rank", F.row_number().over(rank_window)).filter(
        F.col("path_rank") <= top
    )
