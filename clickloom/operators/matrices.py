"""Distributed linear solvers for per-tenant absorbing Markov chains, with one code path for all sizes.

A transition table has `tenant_id`, `source`, `node` and `weight`, the probability of moving from `source`
to `node`. Every random walk must eventually terminate, so some node's outgoing weights sum to less than 1.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import all_not_null
from clickloom.operators.joins import join_lookup
from clickloom.runtime import cached, materialize, scratch_tables, sql_settings

_NODE_KEY = ("tenant_id", "node")
_SOURCE_KEY = ("tenant_id", "source")
_TILE_KEY = ("tenant_id", "blocks", "row_block", "column_block")

_STEPS_PER_CHECKPOINT = 10
_STEP_COLUMNS = [f"walkers_{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]
# Ridge regularization keeps the extrapolation coefficients small enough that rounding error is negligible.
_RIDGE = 1e-10
# Every step uses the same plan, and AQE would discard the partitioning of the cached edges.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def compute_expected_visits(
    nodes: DataFrame, transitions: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the expected `visits` to each node when one random walk starts from every node.

    Each step propagates the residual (`walkers`) with one join and one sum. Edges are partitioned once,
    so only the residual is shuffled, by node id. Every few steps, `_extrapolate_state` accelerates
    convergence. Iteration stops when no node's residual exceeds `tolerance` times its visits.
    """
    spark = nodes.sparkSession
    with scratch_tables(spark) as checkpoint:
        node_ids = checkpoint(
            nodes.select(*_NODE_KEY, F.monotonically_increasing_id().alias("id"))
        )
        edges = join_lookup(
            transitions, node_ids.withColumnRenamed("id", "target"), _NODE_KEY, "inner"
        )
        edges = join_lookup(
            edges, node_ids.withColumnRenamed("node", "source"), _SOURCE_KEY, "inner"
        )
        edges = checkpoint(edges.select("id", "target", "weight"))
        state, exceeds_tolerance = (
            node_ids.select(
                "id", F.lit(1.0).alias("walkers"), F.lit(1.0).alias("visits")
            ),
            True,
        )
        with sql_settings(spark, _DISABLE_AQE_CONF), cached(
            edges.repartition("id")
        ) as edges:
            while exceeds_tolerance:
                state, exceeds_tolerance = _extrapolate_state(
                    checkpoint(_propagate_walk(state, edges)), tolerance
                )
        return materialize(node_ids.join(state, "id").select(*_NODE_KEY, "visits"))


def _propagate_walk(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's current `visits` and residual, plus its residual after each of the next steps."""
    # Apply the null filters a join would infer, so each step has an identical plan wherever it is reused and runs once.
    state = state.filter(all_not_null("id"))
    edges = edges.filter(all_not_null("id", "target"))
    residuals = state.select("id", "walkers")
    history = state.withColumn("step", F.lit(0))
    for step in range(1, len(_STEP_COLUMNS)):
        contributions = edges.join(residuals.hint("shuffle_hash"), "id").selectExpr(
            "target AS id", "walkers * weight AS walkers"
        )
        residuals = contributions.groupBy("id").agg(F.sum("walkers").alias("walkers"))
        history = history.unionByName(
            residuals.withColumn("step", F.lit(step)), allowMissingColumns=True
        )
    step_totals = (
        F.expr(f"sum(if(step = {step}, walkers, 0)) AS {name}")
        for step, name in enumerate(_STEP_COLUMNS)
    )
    return history.groupBy("id").agg(F.sum("visits").alias("visits"), *step_totals)


def _extrapolate_state(history: DataFrame, tolerance: float) -> tuple[DataFrame, bool]:
    """Return the combination of iterates with the smallest residual, and whether it still exceeds `tolerance`.

    Uses reduced rank extrapolation: the system is linear, so any combination whose coefficients sum to 1 converges
    to the same visits, and negative coefficients let residuals cancel. The result is never worse than the last iterate.
    """
    upper_indices = np.triu_indices(len(_STEP_COLUMNS))
    gram = np.zeros((len(_STEP_COLUMNS), len(_STEP_COLUMNS)))
    inner_products = (
        f"coalesce(sum({_STEP_COLUMNS[i]} * {_STEP_COLUMNS[j]} / greatest(visits, 1)), 0)"
        for i, j in zip(*upper_indices)
    )
    gram[upper_indices] = gram.T[upper_indices] = history.selectExpr(
        *inner_products
    ).first()
    candidate_coeffs = [np.identity(len(_STEP_COLUMNS))[-1]]
    norms = np.sqrt(gram.diagonal())
    if norms.all():
        scales = norms.min() / norms
        coeffs = scales * np.linalg.solve(
            gram / np.outer(norms, norms) + _RIDGE * np.identity(len(_STEP_COLUMNS)),
            scales,
        )
        candidate_coeffs.append(coeffs / coeffs.sum())

    def build_state_sql(coeffs: np.ndarray) -> tuple[str, str]:
        residual = " + ".join(
            f"{coeff!r}D * {name}"
            for coeff, name in zip(coeffs.tolist(), _STEP_COLUMNS)
        )
        added_visits = " + ".join(
            f"{coeffs[step:].sum().item()!r}D * {_STEP_COLUMNS[step]}"
            for step in range(1, len(_STEP_COLUMNS))
        )
        return f"({residual})", f"(visits + {added_visits})"

    states = list(map(build_state_sql, candidate_coeffs))
    score_exprs = (
        f"struct(sum(abs({residual})), any(abs({residual}) > {tolerance}D * {visits}))"
        for residual, visits in states
    )
    scored_states = zip(history.selectExpr(*score_exprs).first(), states)
    (_, exceeds_tolerance), (residual, visits) = min(
        scored_states, key=lambda state: state[0][0]
    )
    return history.selectExpr(
        "id", f"{residual} AS walkers", f"{visits} AS visits"
    ), bool(exceeds_tolerance)


def compute_visits_and_rewards(
    nodes: DataFrame, transitions: DataFrame, block_size: int = 512
) -> DataFrame:
    """For a walk starting at each node, compute the expected `visits` to that node and expected total `reward`.

    `nodes` holds the `reward` per visit. Both results come from the fundamental matrix (I - Q)^-1, where
    Q holds the transition weights. It is computed by block Gauss-Jordan elimination over tiles of about
    `block_size` x `block_size`, with one pass per block of nodes and at most four tiles per task.
    """
    with scratch_tables(nodes.sparkSession) as checkpoint:
        block_counts = nodes.groupBy("tenant_id").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        node_blocks = join_lookup(nodes, block_counts, ["tenant_id"]).withColumn(
            "block", F.pmod(F.xxhash64("node"), "blocks")
        )
        block_window = Window.partitionBy("tenant_id", "block")
        index_columns = {
            "place": F.row_number().over(block_window.orderBy("node")) - 1,
            "size": F.count("*").over(block_window),
        }
        indexed_nodes = checkpoint(node_blocks.withColumns(index_columns))
        num_passes, tile_size = indexed_nodes.agg(
            F.max("blocks"), F.max("size")
        ).first()

        tiles = checkpoint(_build_tiles(indexed_nodes, transitions, tile_size))
        for pivot in range(num_passes or 0):
            tiles = checkpoint(_eliminate_pivot(tiles, pivot, tile_size))
        return materialize(_extract_visits_and_rewards(tiles, indexed_nodes, tile_size))


def _build_tiles(
    indexed_nodes: DataFrame, transitions: DataFrame, tile_size: int
) -> DataFrame:
    """Build I - Q as square tiles flattened into `values`. Tiles with no entries are omitted."""

    def build_axis_index(name: str, axis: str) -> DataFrame:
        return indexed_nodes.selectExpr(
            "tenant_id",
            f"node AS {name}",
            f"block AS {axis}_block",
            f"place AS {axis}",
            "blocks",
        )

    def build_tile(row_block: int, column_block: int, entries: pa.Table) -> np.ndarray:
        tile = np.identity(tile_size) * (row_block == column_block)
        np.subtract.at(
            tile,
            (entries["row"].to_numpy(), entries["column"].to_numpy()),
            entries["weight"].to_numpy(),
        )
        return tile

    diagonal = indexed_nodes.selectExpr(*_NODE_KEY, "node AS source", "0D AS weight")
    entries = join_lookup(
        transitions.select(diagonal.columns).union(diagonal),
        build_axis_index("source", "row"),
        _SOURCE_KEY,
        "inner",
    )
    return _apply_per_tile(
        join_lookup(
            entries.drop("blocks"),
            build_axis_index("node", "column"),
            _NODE_KEY,
            "inner",
        ),
        build_tile,
    )


def _eliminate_pivot(tiles: DataFrame, pivot: int, tile_size: int) -> DataFrame:
    """Run one pass of in-place inversion. Each tile depends on the matching pivot row and pivot column tiles."""

    def update_tile(row: int, column: int, inputs: pa.Table) -> np.ndarray:
        input_tiles = dict(
            zip(
                zip(inputs["from_row"].to_pylist(), inputs["from_column"].to_pylist()),
                inputs["values"],
            )
        )

        def get_tile(*coords: int) -> np.ndarray:
            return (
                input_tiles[coords].values.to_numpy().reshape(tile_size, tile_size)
                if coords in input_tiles
                else np.zeros((tile_size, tile_size))
            )

        pivot_inverse = np.linalg.inv(get_tile(pivot, pivot))
        pivot_row_tile = (
            pivot_inverse
            if column == pivot
            else pivot_inverse @ get_tile(pivot, column)
        )
        return (
            pivot_row_tile
            if row == pivot
            else get_tile(row, column) * (column != pivot)
            - get_tile(row, pivot) @ pivot_row_tile
        )

    replicated = tiles.filter(F.col("blocks") > pivot)
    for axis in ("row", "column"):
        source_block = F.col(f"from_{axis}")
        target_blocks = F.when(
            source_block == pivot, F.sequence(F.lit(0), F.col("blocks") - 1)
        ).otherwise(F.array(source_block))
        replicated = replicated.withColumnRenamed(
            f"{axis}_block", f"from_{axis}"
        ).withColumn(f"{axis}_block", F.explode(target_blocks))
    return _apply_per_tile(replicated, update_tile).unionByName(
        tiles.filter(F.col("blocks") <= pivot)
    )


def _apply_per_tile(
    rows: DataFrame, tile_fn: Callable[[int, int, pa.Table], np.ndarray]
) -> DataFrame:
    def compute_tile(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        values = tile_fn(key[-2].as_py(), key[-1].as_py(), group).ravel()
        return pa.table(
            [*(pa.repeat(key_part, 1) for key_part in key), pa.array([values])],
            [*_TILE_KEY, "values"],
        )

    schema = "tenant_id STRING, blocks BIGINT, row_block BIGINT, column_block BIGINT, values ARRAY<DOUBLE>"
    return rows.groupBy(*_TILE_KEY).applyInArrow(compute_tile, schema)


def _extract_visits_and_rewards(
    inverse: DataFrame, indexed_nodes: DataFrame, tile_size: int
) -> DataFrame:
    """Return the inverse's diagonal as `visits` and the inverse times the reward vector as `reward`."""
    blocks = indexed_nodes.groupBy("tenant_id", "block").agg(
        F.collect_list(F.struct("node", "place", "reward"))
    )
    for axis in ("row", "column"):
        inverse = inverse.join(
            blocks.toDF("tenant_id", f"{axis}_block", f"{axis}s"),
            ["tenant_id", f"{axis}_block"],
        )

    def summarize_row(row_node: Column) -> Column:
        def get_entry(column_node: Column) -> Column:
            return F.col("values")[
                row_node["place"] * (tile_size or 0) + column_node["place"]
            ]

        diagonal = F.when(
            F.col("row_block") == F.col("column_block"), get_entry(row_node)
        )
        dot_product = F.aggregate(
            "columns",
            F.lit(0.0),
            lambda acc, column_node: acc
            + get_entry(column_node) * column_node["reward"],
        )
        return F.struct(
            row_node["node"].alias("node"),
            diagonal.alias("visits"),
            dot_product.alias("reward"),
        )

    partial_sums = inverse.select(
        "tenant_id", F.inline(F.transform("rows", summarize_row))
    )
    return partial_sums.groupBy(*_NODE_KEY).agg(
        F.sum("visits").alias("visits"), F.sum("reward").alias("reward")
    )
