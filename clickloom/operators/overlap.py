"""Compute the exact audience overlap between pairs of a tenant's campaigns.

The overlaps are the product of the sparse campaign-by-user matrix with its transpose. With a naive
self-join, a crawler that saw every campaign would generate every pair. Four optimizations avoid
that while keeping the result exact:

1. Campaigns with fewer viewers than the threshold cannot be in a pair and are filtered out.
2. Each pair is counted under its smaller campaign. Campaigns of similar size are grouped into a
   tile, which receives one list per viewer: that viewer's campaign numbers in this tile and later
   ones. A task can therefore compute final counts, and pairs below the threshold are never shuffled.
3. Prefix filtering: each campaign defers the (threshold - 1) users with the longest campaign lists.
   A qualifying pair must share at least one remaining user, so only those generate candidate pairs.
   Deferred users are checked against the candidates only.
4. A tile with many viewers is hash-partitioned by user, and the partial counts are summed. These
   counts are few, because few campaigns are larger than those in such a tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.domain import AD_IMPRESSION, CAMPAIGN_KEY, SHOPPER_KEY
from clickloom.functions.events import is_event_type, all_not_null
from clickloom.operators.joins import join_lookup
from clickloom.runtime import materialize

_PAIR_COUNT_COLUMNS = ("smaller", "larger", "shared_users")


def compute_audience_overlap(
    events: DataFrame,
    min_shared: int = 5,
    tile_size: int = 256,
    tile_viewers: int = 500_000,
) -> DataFrame:
    """Return campaign pairs that share at least `min_shared` viewers, with their Jaccard similarity.

    A task processes `tile_size` campaigns and about `tile_viewers` viewers at a time. Neither affects the result.
    """
    viewers = materialize(
        events.filter(
            is_event_type(AD_IMPRESSION) & all_not_null(*CAMPAIGN_KEY, "user_id")
        )
        .select(*CAMPAIGN_KEY, "user_id")
        .distinct()
    )
    audience_sizes = (
        viewers.groupBy(*CAMPAIGN_KEY)
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") >= min_shared)
    )
    sorted_sizes = audience_sizes.orderBy("tenant_id", "users", "campaign_id")
    audiences = materialize(
        sorted_sizes.withColumn("number", F.monotonically_increasing_id())
    )
    tile_window = Window.partitionBy("tenant_id", F.expr(f"number DIV {tile_size}"))
    tiled_audiences = audiences.withColumns(
        {
            "tile": F.min("number").over(tile_window),
            "parts": F.ceil(F.sum("users").over(tile_window) / tile_viewers),
        }
    )

    pairs = _count_shared_users(
        join_lookup(viewers, tiled_audiences, CAMPAIGN_KEY, "inner"),
        min_shared,
        tile_size,
    )
    for side in ("smaller", "larger"):
        audience_lookup = audiences.select(
            F.col("number").alias(side),
            F.struct(*CAMPAIGN_KEY, "users").alias(f"{side}_audience"),
        )
        pairs = join_lookup(pairs, audience_lookup, [side], "inner")
    a, b = (
        select_fn("smaller_audience", "larger_audience")
        for select_fn in (F.least, F.greatest)
    )
    shared_users = F.col("shared_users")
    return pairs.select(
        a["tenant_id"].alias("tenant_id"),
        a["campaign_id"].alias("campaign_a"),
        b["campaign_id"].alias("campaign_b"),
        a["users"].alias("users_a"),
        b["users"].alias("users_b"),
        shared_users,
        (shared_users / (a["users"] + b["users"] - shared_users)).alias("jaccard"),
    )


def _count_shared_users(
    viewers: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Count shared users per pair of campaign numbers, keeping pairs with at least `min_shared`."""

    def count_pairs(key: tuple, users: pa.Table) -> pa.Table:
        tile, num_parts, _ = (value.as_py() for value in key)
        tile_end = (tile // tile_size + 1) * tile_size
        min_count = max(min_shared, 1) if num_parts == 1 else 1
        return pa.table(
            dict(
                zip(
                    _PAIR_COUNT_COLUMNS,
                    _count_tile_pairs(
                        users["campaigns"].combine_chunks(), tile_end, min_count
                    ),
                )
            )
        )

    remaining_campaigns = F.filter("campaigns", lambda number: number >= F.col("tile"))
    return (
        viewers.groupBy(*SHOPPER_KEY)
        .agg(
            F.sort_array(F.collect_list("number")).alias("campaigns"),
            F.collect_set(F.struct("tile", "parts")).alias("tiles"),
        )
        .select("user_id", "campaigns", F.inline("tiles"))
        .select(
            "tile",
            "parts",
            F.pmod(F.xxhash64("user_id"), "parts").alias("part"),
            remaining_campaigns.alias("campaigns"),
        )
        .filter(F.size("campaigns") > 1)
        .groupBy("tile", "parts", "part")
        .applyInArrow(
            count_pairs, ", ".join(f"{name} BIGINT" for name in _PAIR_COUNT_COLUMNS)
        )
        .groupBy("smaller", "larger")
        .agg(F.sum("shared_users").alias("shared_users"))
        .filter(F.col("shared_users") >= min_shared)
    )


def _count_tile_pairs(
    campaign_lists: pa.ListArray, tile_end: int, min_count: int
) -> np.ndarray:
    """Count co-occurrences of each campaign below `tile_end` with later campaigns in the sorted lists.

    Only pairs that occur in at least `min_count` lists are returned.
    """
    campaign_numbers = campaign_lists.flatten().to_numpy()
    list_lengths = campaign_lists.value_lengths().to_numpy()
    tile_indices = np.flatnonzero(campaign_numbers < tile_end)
    suffix_lengths = (
        np.repeat(np.cumsum(list_lengths), list_lengths)[tile_indices]
        - tile_indices
        - 1
    )
    sort_order = np.lexsort((-suffix_lengths, campaign_numbers[tile_indices]))
    campaigns, group_starts = np.unique(
        campaign_numbers[tile_indices[sort_order]], return_index=True
    )

    pair_counts = []
    for campaign, group_indices in zip(
        campaigns, np.split(sort_order, group_starts[1:])
    ):
        deferred_indices, prefix_indices = np.split(group_indices, [min_count - 1])
        starts = tile_indices[prefix_indices] + 1
        lengths = suffix_lengths[prefix_indices]
        candidate_indices = np.repeat(
            starts - np.cumsum(lengths) + lengths, lengths
        ) + np.arange(lengths.sum())
        candidates, counts = np.unique(
            campaign_numbers[candidate_indices], return_counts=True
        )
        for start, length in zip(
            tile_indices[deferred_indices], suffix_lengths[deferred_indices]
        ):
            user_campaigns = campaign_numbers[start : start + length + 1]
            counts += (
                user_campaigns[np.searchsorted(user_campaigns, candidates, "right") - 1]
                == candidates
            )
        pair_counts.append(
            np.stack((np.full_like(candidates, campaign), candidates, counts))[
                :, counts >= min_count
            ]
        )
    return np.concatenate(pair_counts, axis=1)
