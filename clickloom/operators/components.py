"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count
never grows, a chain of n nodes converges in about log n iterations, and high-degree nodes are only
involved in a min aggregation and a lookup join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import join_lookup
from clickloom.runtime import materialize, scratch_tables


def contract_to_stars(edges: DataFrame, scope_columns: Sequence[str] = ()) -> DataFrame:
    """Rewire `node` -> `smaller` edges until each points directly to the minimum node of its component.

    Node ids are only unique within `scope_columns`. The result has one row per connected node,
    excluding the minimum node of each component.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select(*scope_columns, "node", "smaller").distinct())
        while not _is_star_forest(edges, scope_columns):
            edges = checkpoint(
                _small_star(
                    checkpoint(_large_star(edges, scope_columns)), scope_columns
                )
            )
        return materialize(edges)


def _smallest_neighbour(edges: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope_columns, "node").agg(F.min("smaller").alias("smallest"))


def _large_star(edges: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    """Replace each edge's `smaller` endpoint with the minimum of that node and its neighbours."""
    min_neighbours = _smallest_neighbour(edges, scope_columns).withColumnRenamed(
        "node", "smaller"
    )
    joined = join_lookup(edges, min_neighbours, [*scope_columns, "smaller"])
    return joined.select(
        *scope_columns, "node", F.coalesce("smallest", "smaller").alias("smaller")
    )


def _small_star(edges: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(
        F.col("smaller") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("smaller"))
    return (
        join_lookup(
            edges,
            _smallest_neighbour(edges, scope_columns),
            [*scope_columns, "node"],
            "inner",
        )
        .select(
            *scope_columns,
            source_node.alias("node"),
            F.col("smallest").alias("smaller")
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame, scope_columns: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = F.stack(F.lit(2), "node", F.lit(True), "smaller", F.lit(False)).alias(
        "node", "leads_down"
    )
    nodes = edges.select(*scope_columns, endpoints).groupBy(*scope_columns, "node")
    return (
        nodes.agg((F.bool_or("leads_down") & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
