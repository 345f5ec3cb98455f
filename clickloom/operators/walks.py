"""Score products and pages by modelling shopper navigation as a random walk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.domain import AD_IMPRESSION, ADD_TO_CART, PRODUCT_VIEW, SESSION_KEY
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.operators.joins import join_lookup, time_sort_key
from clickloom.operators.matrices import (
    compute_expected_visits,
    compute_visits_and_rewards,
)
from clickloom.operators.ordering import SlicedOrder
from clickloom.runtime import materialize


def compute_product_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank for each tenant's products from transitions between consecutive views.

    Teleportation is uniform across products, so it only scales the solution. The scores are the
    normalized expected visits of random walks that start at every product and stop at their first teleport.
    """
    views = events.filter(
        is_event_type(PRODUCT_VIEW) & all_not_null(*SESSION_KEY, "product_id", "ts")
    ).select(
        *SESSION_KEY,
        "seq",
        F.unix_micros("ts").alias("time"),
        F.col("product_id").alias("node")
    )
    with_previous = SlicedOrder.of(views, SESSION_KEY, "time", "seq").previous(
        views, "node", "source"
    )
    transitions = materialize(
        with_previous.groupBy("tenant_id", "node", "source").agg(
            F.count("*").alias("moves")
        )
    )

    products = transitions.groupBy("tenant_id", "node").agg(
        F.sum("moves").alias("view_count")
    )
    edges = transitions.filter(F.col("source") != F.col("node"))
    out_degrees = edges.groupBy("tenant_id", "source").agg(
        F.sum("moves").alias("departures")
    )
    weighted_edges = join_lookup(
        edges, out_degrees, ["tenant_id", "source"], "inner"
    ).withColumn("weight", damping * F.col("moves") / F.col("departures"))
    visits = compute_expected_visits(products, weighted_edges)
    totals = visits.groupBy("tenant_id").agg(F.sum("visits").alias("total"))
    return join_lookup(
        products.join(visits, ["tenant_id", "node"]), totals, ["tenant_id"], "inner"
    ).select(
        "tenant_id",
        F.col("node").alias("product_id"),
        "view_count",
        (F.col("visits") / F.col("total")).alias("score"),
    )


def compute_page_removal_effects(events: DataFrame, block_size: int = 512) -> DataFrame:
    """Compute each tenant's conversion probability with and without each page's ads.

    Sessions are modelled as a Markov chain from a start state, through their impression pages, to
    conversion (a cart addition) or exit. The chain reproduces the counts it was fitted on, so its
    conversion probability equals the observed rate. The number of sessions that reach a page is its
    touch count divided by the expected visits per such session, and each converts with that page's
    own probability. `block_size` sets the work per task and does not affect the result.
    """
    transitions = materialize(_count_page_transitions(events))
    is_start = F.col("source").isNull()
    is_conversion = F.col("node").isNull()
    count = F.col("moves")
    pages = transitions.groupBy(
        "tenant_id", F.coalesce("node", "source").alias("page")
    ).agg(
        _sum_where(~is_conversion, count).alias("touch_count"),
        _sum_where(is_start, count).alias("starts"),
        _sum_where(is_conversion, count).alias("baskets"),
    )
    tenant_totals = pages.groupBy("tenant_id").agg(
        F.sum("starts").alias("sessions"), F.sum("baskets").alias("won")
    )

    out_degrees = pages.select(
        "tenant_id", F.col("page").alias("source"), "touch_count"
    )
    edges = join_lookup(
        transitions.filter(all_not_null("source", "node")),
        out_degrees,
        ["tenant_id", "source"],
        "inner",
    )
    nodes = pages.select(
        "tenant_id",
        F.col("page").alias("node"),
        F.expr("baskets / touch_count AS reward"),
    )
    solution = compute_visits_and_rewards(
        nodes, edges.withColumn("weight", count / F.col("touch_count")), block_size
    )
    pages = pages.join(
        solution.withColumnRenamed("node", "page"), ["tenant_id", "page"]
    )

    lost_conversions = F.greatest(
        F.lit(0.0),
        F.least(F.col("touch_count") / F.col("visits") * F.col("reward"), "won"),
    )
    return join_lookup(pages, tenant_totals, ["tenant_id"], "inner").select(
        "tenant_id",
        "page",
        "touch_count",
        (F.col("won") / F.col("sessions")).alias("basket_probability"),
        ((F.col("won") - lost_conversions) / F.col("sessions")).alias(
            "probability_without"
        ),
    )


def _count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from page `source` to page `node` up to each session's first cart addition.

    A null `source` marks the session start and a null `node` marks the conversion.
    """
    is_cart = is_event_type(ADD_TO_CART)
    page = F.col("context")["page"]
    steps = events.filter(
        all_not_null(*SESSION_KEY, "ts")
        & (is_cart | (is_event_type(AD_IMPRESSION) & page.isNotNull()))
    ).select(
        *SESSION_KEY,
        "seq",
        time_sort_key(F.unix_micros("ts"), ~is_cart).alias("tick"),
        F.when(~is_cart, page).alias("node")
    )
    with_previous = SlicedOrder.of(steps, SESSION_KEY, "tick", "seq").running(
        steps,
        previous=(F.max, F.struct("tick", "seq", "node")),
        after_cart=(F.max, F.col("node").isNull()),
    )
    return (
        with_previous.withColumn("source", F.col("previous.node"))
        .filter(
            ~F.coalesce("after_cart", F.lit(False))
            & F.coalesce("node", "source").isNotNull()
        )
        .groupBy("tenant_id", "source", "node")
        .agg(F.count("*").alias("moves"))
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
