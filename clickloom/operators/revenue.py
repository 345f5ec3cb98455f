"""Attribute add-to-cart revenue to campaigns using several attribution models."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    ATTRIBUTION_WINDOW,
    CAMPAIGN_KEY,
    JOURNEY_KEY,
    SHOPPER_KEY,
)
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.functions.times import DAY, WEEK, micros, utc_date
from clickloom.operators.joins import (
    flag_preceded_by,
    asof_join_backward,
    time_sort_key,
)
from clickloom.operators.ordering import SlicedOrder
from clickloom.runtime import materialize

_MONEY_TYPE = "decimal(28,2)"
# Cart shares are added to a running sum and later subtracted, so use a decimal to make them cancel exactly.
_SHARE_TYPE = "decimal(38,20)"


def get_attributed_carts(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return add-to-cart events preceded by a click in the same journey within `window`, one row per event."""
    carts = events.filter(is_event_type(ADD_TO_CART) & all_not_null(*JOURNEY_KEY, "ts"))
    return flag_preceded_by(
        carts, events.filter(is_event_type(AD_CLICK)), JOURNEY_KEY, window, "attributed"
    ).filter("attributed")


def compute_daily_revenue(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute attributed revenue per campaign and day, and the portion from products whose ad was clicked."""
    clicks = events.filter(is_event_type(AD_CLICK))
    return (
        flag_preceded_by(
            get_attributed_carts(events, window),
            clicks,
            [*JOURNEY_KEY, "product_id"],
            window,
            "same_product",
        )
        .groupBy(*CAMPAIGN_KEY, utc_date("ts").alias("cart_date"))
        .agg(
            F.count("*").alias("cart_count"),
            _sum_money("amount").alias("revenue"),
            _sum_money(F.when(F.col("same_product"), F.col("amount"))).alias(
                "same_product_revenue"
            ),
        )
    )


def compute_roas(
    events: DataFrame, spend_lines: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Divide each campaign's attributed revenue by its billed spend; `roas` is null unless spend is positive."""
    deduped_spend = (
        spend_lines.filter(all_not_null(*CAMPAIGN_KEY))
        .select("spend_id", *CAMPAIGN_KEY, "spend")
        .distinct()
    )
    revenue = F.col("revenue").cast("double")
    spend = F.col("spend").cast("double")
    return (
        get_attributed_carts(events, window)
        .unionByName(deduped_spend, allowMissingColumns=True)
        .groupBy(*CAMPAIGN_KEY)
        .agg(_sum_money("amount").alias("revenue"), _sum_money("spend").alias("spend"))
        .withColumn("roas", F.when(spend > 0, revenue / spend))
    )


def attribute_last_click(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Return every add-to-cart event with the shopper's last ad click within `lookback`, if any, across sessions."""
    carts_and_clicks = _filter_carts_and_touches(events, AD_CLICK)
    carts = asof_join_backward(
        carts_and_clicks,
        SHOPPER_KEY,
        is_event_type(ADD_TO_CART),
        click=F.struct("ts", "seq", "campaign_id", "session_id"),
    )
    is_attributed = _is_within_lookback("click.ts", lookback)
    is_same_session = F.coalesce(
        F.col("click.session_id") == F.col("session_id"), F.lit(False)
    )
    return carts.select(
        F.col("seq").alias("cart_seq"),
        "tenant_id",
        "amount",
        F.when(is_attributed, F.col("click.seq")).alias("click_seq"),
        F.when(is_attributed, F.col("click.campaign_id")).alias("campaign_id"),
        F.when(is_attributed, is_same_session).alias("same_session"),
    )


def attribute_view_through(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Aggregate view-through conversions per campaign.

    An add-to-cart event qualifies if, within `lookback`, the shopper saw an ad for the product but clicked none.
    """
    carts = asof_join_backward(
        _filter_carts_and_touches(events, AD_IMPRESSION, AD_CLICK).filter(
            all_not_null("product_id")
        ),
        [*SHOPPER_KEY, "product_id"],
        is_event_type(ADD_TO_CART),
        impression=F.when(
            is_event_type(AD_IMPRESSION), F.struct("ts", "seq", "campaign_id")
        ),
        click_ts=F.when(is_event_type(AD_CLICK), F.col("ts")),
    )
    return (
        carts.filter(
            _is_within_lookback("impression.ts", lookback)
            & ~_is_within_lookback("click_ts", lookback)
        )
        .groupBy("tenant_id", F.col("impression.campaign_id").alias("campaign_id"))
        .agg(
            F.count("*").alias("cart_count"),
            F.count_distinct("user_id").alias("user_count"),
            _sum_money("amount").alias("revenue"),
        )
    )


def attribute_multi_touch(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Apply linear attribution: split each cart equally among the shopper's impressions and clicks within `lookback`.

    Uses a sweep line to avoid joining carts to touches. Each cart adds the start and end of its lookback
    window to the shopper's timeline. The first pass counts the touches in each window. The second keeps a
    running sum of the per-touch shares of all open windows and credits each touch with the current sum.
    """
    # `edge` is 1 at the start of a cart's lookback window, -1 at its end and 0 for a touch.
    edge, is_touch = F.col("edge"), F.col("edge") == 0
    timeline = (
        _filter_carts_and_touches(events, AD_IMPRESSION, AD_CLICK)
        .withColumn(
            "edge",
            F.explode(
                F.when(is_event_type(ADD_TO_CART), F.lit([1, -1])).otherwise(F.lit([0]))
            ),
        )
        .select(*SHOPPER_KEY, "campaign_id", "seq", "ts", "amount", "edge")
    )
    sort_key = time_sort_key(
        F.unix_micros("ts") - F.when(edge == 1, micros(lookback)).otherwise(0), is_touch
    )
    timeline = timeline.withColumn("tick", sort_key)
    sliced_order = SlicedOrder.of(timeline, SHOPPER_KEY, "tick", "seq")

    touch_count = F.col("touches").cast("decimal(19,0)")
    cart_edges = (
        sliced_order.running(timeline, touches_before=(F.sum, is_touch.cast("long")))
        .filter(~is_touch)
        .groupBy(*SHOPPER_KEY, "seq", "ts", "amount")
        .agg(F.sum(-edge * F.col("touches_before")).alias("touches"))
        .filter(touch_count > 0)
        .transform(materialize)
        .withColumn("edge", F.explode(F.lit([1, -1])))
        .withColumn("tick", sort_key)
    )
    running_credits = sliced_order.running(
        timeline.filter(is_touch).unionByName(cart_edges, allowMissingColumns=True),
        open_carts=(F.sum, edge),
        carts=(F.sum, (edge / touch_count).cast(_SHARE_TYPE)),
        revenue=(
            F.sum,
            (
                F.when(edge > 0, F.col("amount")).otherwise(-F.col("amount"))
                / touch_count
            ).cast(_SHARE_TYPE),
        ),
    )
    return (
        running_credits.filter(is_touch & (F.col("open_carts") > 0))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.sum("carts").cast("double").alias("credited_carts"),
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias(
                "credited_revenue"
            ),
        )
    )


def _filter_carts_and_touches(events: DataFrame, *touch_types: str) -> DataFrame:
    """Return identified shoppers' add-to-cart events and their `touch_types` events that have a `campaign_id`."""
    is_touch = is_event_type(*touch_types) & all_not_null("campaign_id")
    return events.filter(
        all_not_null(*SHOPPER_KEY, "ts") & (is_event_type(ADD_TO_CART) | is_touch)
    )


def _is_within_lookback(touch_ts_col: str, lookback: timedelta) -> Column:
    return F.coalesce(
        F.unix_micros("ts") - F.unix_micros(touch_ts_col) <= micros(lookback),
        F.lit(False),
    )


def _sum_money(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(_MONEY_TYPE)
