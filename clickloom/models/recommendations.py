"""Recommend unseen products to each shopper based on product views and add-to-cart events.

The model is item-to-item nearest neighbours. Two products are linked by the number of shoppers who
moved directly between them, so a history of n interactions yields fewer than n pairs. A product's
score for a shopper is its strongest link to any product they have seen. Falling back to the most
popular unseen products guarantees a full list whenever the catalogue is large enough.

The result is exact without joining a popular product's shoppers to all of its links: for a shopper who has seen
n products, the best unseen ones are in the top n + picks of any ranking. Most need far fewer. Each product's
top few links form a shortlist, and the remaining links are pruned unless they score at least as high as its last entry.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.domain import ADD_TO_CART, PRODUCT_VIEW, SHOPPER_KEY
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.operators.joins import join_lookup, repeat_rows
from clickloom.operators.ordering import SlicedOrder
from clickloom.runtime import materialize
from clickloom.sources.tables import write_table

_PRODUCT = ("tenant_id", "product_id")
_PAIR = (*SHOPPER_KEY, "product_id")

# Pseudo-count added to each product's shopper count, so a single observed transition carries little weight.
_SHRINKAGE = 3
# Fallback score of the most popular product, for a shopper who has no link to it.
_POPULARITY_SCORE = 1e-4


def recommend_products(
    events: DataFrame, split: datetime, output_dir: str, picks: int = 5
) -> DataFrame:
    """Recommend `picks` products to each shopper, training only on interactions before `split`.

    Writes `recommendations` to the new directory `output_dir` and returns them. Also writes `hits`, the number
    of shoppers who later interacted with a recommended product, for both the model and a popularity baseline.
    """
    interactions = events.filter(
        is_event_type(PRODUCT_VIEW, ADD_TO_CART) & all_not_null(*_PAIR, "ts")
    )
    train_df = interactions.filter(F.col("ts") < split)
    seen = materialize(train_df.select(*_PAIR).distinct())
    products = materialize(_rank_products(seen))
    search_depths = materialize(
        seen.groupBy(*SHOPPER_KEY).agg((F.count("*") + picks).alias("depth"))
    )
    popular = materialize(_top_popular_unseen(seen, search_depths, products, picks))

    links = materialize(_rank_neighbours(train_df, products))
    fallback = popular.select(
        *_PAIR, (_POPULARITY_SCORE / F.col("rank")).alias("score")
    )
    shortlist = materialize(
        _top_scored_unseen(
            _get_top_neighbours(seen, links, picks).unionByName(fallback), seen, picks
        )
    )
    thresholds = shortlist.filter(F.col("pick_rank") == picks).select(
        *SHOPPER_KEY, F.col("score").alias("bar")
    )
    extra_candidates = _get_remaining_neighbours(
        seen, search_depths.join(thresholds, list(SHOPPER_KEY), "left"), links, picks
    )
    recommendations = _top_scored_unseen(
        shortlist.drop("pick_rank").unionByName(extra_candidates), seen, picks
    )
    recommendations = write_table(recommendations, f"{output_dir}/recommendations")
    write_table(
        _count_hits(
            recommendations, popular, interactions.filter(F.col("ts") >= split)
        ),
        f"{output_dir}/hits",
    )
    return recommendations


def _rank_products(seen: DataFrame) -> DataFrame:
    """Return each product's `shoppers` count and popularity `rank` within its tenant, breaking ties by id."""
    products = seen.groupBy(*_PRODUCT).agg(F.count("*").alias("shoppers"))
    sort_keys = ("tenant_id", F.desc("shoppers"), "product_id")
    sorted_df = products.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    return (
        SlicedOrder.of(indexed_df, ["tenant_id"], "place")
        .position(indexed_df, "rank")
        .drop("place")
    )


def _top_popular_unseen(
    seen: DataFrame, search_depths: DataFrame, products: DataFrame, picks: int
) -> DataFrame:
    """Return each shopper's most popular unseen products, searching only the top `depth` ranks."""
    rank_window = Window.partitionBy("user_id", "tenant_id").orderBy("rank")
    ranks = repeat_rows(search_depths, F.col("depth"), "rank")
    return (
        join_lookup(ranks, products, ["tenant_id", "rank"], "inner")
        .join(seen, list(_PAIR), "left_anti")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= picks)
        .select(*_PAIR, "rank")
    )


def _top_scored_unseen(candidates: DataFrame, seen: DataFrame, picks: int) -> DataFrame:
    """Return each shopper's top unseen products by maximum score, with their `pick_rank`, in a single shuffle."""
    rank_window = Window.partitionBy("user_id", "tenant_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.unionByName(seen, allowMissingColumns=True)
        .repartition("user_id", "tenant_id")
        .groupBy(*_PAIR)
        .agg(
            F.max("score").alias("score"),
            F.every(all_not_null("score")).alias("is_new"),
        )
        .filter("is_new")
        .select(
            *SHOPPER_KEY,
            F.row_number().over(rank_window).alias("pick_rank"),
            "product_id",
            "score",
        )
        .filter(F.col("pick_rank") <= picks)
    )


def _get_top_neighbours(seen: DataFrame, links: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` nearest neighbours of each product a shopper has seen, with their scores."""
    nearest = F.collect_list(
        F.struct(F.col("neighbour").alias("product_id"), "score")
    ).alias("nearest")
    top_neighbours = (
        links.filter(F.col("place") <= top_k).groupBy(*_PRODUCT).agg(nearest)
    )
    return join_lookup(seen, top_neighbours, _PRODUCT, "inner").select(
        *SHOPPER_KEY, F.inline("nearest")
    )


def _get_remaining_neighbours(
    seen: DataFrame, shoppers: DataFrame, links: DataFrame, top_k: int
) -> DataFrame:
    """Return neighbours ranked after `top_k`, up to each shopper's `depth`, that meet the score threshold `bar`, if set."""
    tail_links = links.filter(F.col("place") > top_k)
    tail_stats = tail_links.groupBy(*_PRODUCT).agg(
        F.max("place").alias("degree"), F.max("score").alias("score")
    )
    meets_threshold = F.col("bar").isNull() | (F.col("score") >= F.col("bar"))
    eligible = join_lookup(
        join_lookup(seen, tail_stats, _PRODUCT, "inner"), shoppers, SHOPPER_KEY, "inner"
    ).filter(meets_threshold)
    ranks = repeat_rows(
        eligible.drop("score"), F.least("depth", "degree") - top_k, "place"
    )
    candidates = join_lookup(
        ranks.withColumn("place", F.col("place") + top_k),
        tail_links,
        [*_PRODUCT, "place"],
        "inner",
    )
    return candidates.filter(meets_threshold).select(
        *SHOPPER_KEY, F.col("neighbour").alias("product_id"), "score"
    )


def _rank_neighbours(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each product's neighbours as `place`, scored by the smoothed fraction of its shoppers who moved between the two."""
    timeline = interactions.select(*_PAIR, "seq", F.unix_micros("ts").alias("time"))
    transitions = SlicedOrder.of(timeline, SHOPPER_KEY, "time", "seq").previous(
        timeline, "product_id", "previous"
    )
    symmetric_pairs = F.stack(
        F.lit(2), "previous", "product_id", "product_id", "previous"
    ).alias("product_id", "neighbour")
    links = (
        transitions.filter(F.col("previous") != F.col("product_id"))
        .select(*SHOPPER_KEY, symmetric_pairs)
        .groupBy(*_PRODUCT, "neighbour")
        .agg(F.count_distinct("user_id").alias("movers"))
    )
    rank_window = Window.partitionBy(*_PRODUCT).orderBy(F.desc("movers"), "neighbour")
    score = (F.col("movers") / (F.col("shoppers") + _SHRINKAGE)).alias("score")
    ranked_links = links.withColumn("place", F.row_number().over(rank_window))
    return join_lookup(ranked_links, products, _PRODUCT, "inner").select(
        *_PRODUCT, "neighbour", "place", score
    )


def _count_hits(
    recommendations: DataFrame, popular: DataFrame, test_df: DataFrame
) -> DataFrame:
    combined = recommendations.selectExpr(*_PAIR, "true AS model").unionByName(
        popular.selectExpr(*_PAIR, "false AS model")
    )
    hits = (
        combined.join(test_df.select(*_PAIR).distinct(), list(_PAIR), "left_semi")
        .select(*SHOPPER_KEY, "model")
        .distinct()
    )
    return hits.agg(
        F.count_if("model").alias("model_hits"),
        F.count_if(~F.col("model")).alias("popularity_hits"),
    )
