"""Weighted PageRank over the item co-occurrence graph.

An edge's weight is the number of baskets containing both items. Let ``weight`` be an item's weighted
degree and ``flow = score / weight`` its contribution per unit of edge weight. With damping ``d``
over ``n`` items::

    weight * flow - d * (sum over neighbors of edge weight * neighbor's flow) = (1 - d) / n

Edges within a wide basket are not enumerated. The basket becomes a *hub* node, an extra unknown
equal to the sum of its items' flows; each item receives that sum minus its own flow. The system
stays symmetric positive definite, so the conjugate gradient method solves it in far fewer iterations
than power iteration. This variant needs one reduction per iteration (Chronopoulos and Gear, 1989).

Edges are partitioned into tiles once, by source *block* and target *part*, and never reshuffled.
Each iteration sends every tile one array with the state of its block. A node is therefore sent
once per part and receives one partial sum per block, regardless of its degree.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import materialize_with_stats
from tillhouse.operators.unions import union_all
from tillhouse.workspace import Workspace

# Minimum edges per tile when tiles are split to increase parallelism.
EDGES_PER_PART = 100_000

_MAX_TILE_EDGES = 8_000_000
_MAX_BLOCK_NODES = 500_000
_MAX_ITERATIONS = 200
_NODE_KEY = ["is_hub", "id"]
_TILE_KEY = ["from_hub", "block", "part"]
_REDUCTIONS = (
    "sum(residual * residual / diagonal) AS energy",
    "sum(response * residual / diagonal) AS curvature",
    "max(IF(is_hub, 0, abs(residual))) + sum(IF(is_hub, abs(residual), 0)) AS error",
)


def basket_pagerank(
    pair_counts: DataFrame,
    wide_baskets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` that co-occurs with another.

    ``pair_counts`` and ``wide_baskets`` are ``Baskets.ordinary_ties()`` and ``Baskets.wide``. They
    should be materialized, since edges are recomputed from them if an executor is lost. The
    right-hand side is scaled to 1 while solving, so the residuals bound the relative error of every
    score. Iteration stops once that bound is within ``tolerance``.
    """
    edges = _build_edges(pair_counts, wide_baskets.filter("width > 1"))
    with Workspace(pair_counts.sparkSession) as workspace:
        nodes = workspace.store(
            edges.groupBy(*_NODE_KEY).agg(
                F.sum("ties").cast("double").alias("weight"),
                F.count_if("from_hub").alias("hubs"),
                F.count("*").alias("edges"),
            )
        )
        num_items, mean_weight = (
            nodes.filter("NOT is_hub").agg(F.count("*"), F.avg("weight")).first()
        )
        if num_items == 0:
            return pair_counts.selectExpr("item", "0D AS score").limit(0)
        blocks, parts = _choose_grid_size(nodes, edges_per_part)
        nodes = workspace.store(_assign_blocks(nodes, blocks))
        edges = _partition_into_tiles(edges, nodes, blocks, parts).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            initial_state = _start(nodes, mean_weight, damping)
            solution = _solve(
                initial_state, edges, parts, damping, tolerance, workspace
            )
        finally:
            edges.unpersist()
        score_expr = f"flow * weight * {(1 - damping) / num_items}D AS score"
        return materialize_with_stats(
            solution.filter("NOT is_hub").selectExpr("id AS item", score_expr)
        )


def _start(nodes: DataFrame, mean_weight: float, damping: float) -> DataFrame:
    """Initialize the solver state with uniform flows whose scores sum to 1.

    This initial guess eliminates the slowest-converging component of the error.
    """
    uniform_flow = 1 / ((1 - damping) * mean_weight)
    return nodes.selectExpr(
        *_NODE_KEY,
        "weight",
        "block",
        f"IF(is_hub, {damping}D, weight + {damping}D * hubs) AS diagonal",
        f"IF(is_hub, weight, 1) * {uniform_flow}D AS flow",
        f"IF(is_hub, 0, 1 - weight / {mean_weight}D) AS residual",
        "0D AS direction",
        "0D AS effect",
    )


def _build_edges(pair_counts: DataFrame, wide_baskets: DataFrame) -> DataFrame:
    """Build the directed edge list. ``ties`` counts the co-occurrences each edge represents."""
    edge_dfs = (
        pair_counts.selectExpr("false", "item", "false", "other", "shared", "shared"),
        wide_baskets.selectExpr("false", "item", "true", "basket", "1", "width - 1"),
        wide_baskets.selectExpr("true", "basket", "false", "item", "1", "1"),
    )
    return union_all(
        df.toDF(*_NODE_KEY, "from_hub", "from_id", "strength", "ties")
        for df in edge_dfs
    )


def _choose_grid_size(nodes: DataFrame, min_tile_edges: int) -> tuple[int, int]:
    """Return the block and part counts. Shuffle volume is lowest when they are roughly equal."""
    num_nodes, num_edges = nodes.agg(F.count("*"), F.sum("edges")).first()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    tiles = max(
        num_edges / _MAX_TILE_EDGES, min(num_edges / min_tile_edges, 2 * parallelism)
    )
    blocks = math.ceil(max(math.sqrt(tiles), num_nodes / _MAX_BLOCK_NODES))
    return blocks, math.ceil(tiles / blocks)


def _assign_blocks(nodes: DataFrame, blocks: int) -> DataFrame:
    """Hash each node to a ``block`` and add its zero-based index (``slot``), ordered by id."""
    slot = F.row_number().over(Window.partitionBy("is_hub", "block").orderBy("id")) - 1
    return nodes.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "slot", slot
    )


def _partition_into_tiles(
    edges: DataFrame, nodes: DataFrame, blocks: int, parts: int
) -> DataFrame:
    sources = nodes.selectExpr("is_hub AS from_hub", "id AS from_id", "block", "slot")
    tiled_edges = sources.join(edges, ["from_hub", "from_id"]).selectExpr(
        "from_hub",
        "block",
        f"pmod(xxhash64(id), {parts}) AS part",
        "slot",
        *_NODE_KEY,
        "strength",
    )
    # Use at least two partitions, as Spark would reshuffle a single partition on every join.
    return tiled_edges.repartition(max(blocks * parts, 2), *_TILE_KEY)


def _solve(
    state: DataFrame,
    edges: DataFrame,
    parts: int,
    damping: float,
    tolerance: float,
    workspace: Workspace,
) -> DataFrame:
    previous_energy = float("inf")
    step_size = 1.0
    previous_state = None
    for _ in range(_MAX_ITERATIONS):
        state = workspace.store(_respond(state, edges, parts, damping))
        if previous_state is not None:
            workspace.discard(previous_state)
        previous_state = state
        energy, curvature, error = state.selectExpr(*_REDUCTIONS).first()
        if error <= tolerance:
            return state
        beta = energy / previous_energy
        step_size = energy / (curvature - beta * energy / step_size)
        state = _update_state(state, beta, step_size)
        previous_energy = energy
    raise RuntimeError(
        f"PageRank did not reach {tolerance} in {_MAX_ITERATIONS} passes."
    )


def _respond(
    state: DataFrame, edges: DataFrame, parts: int, damping: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and the Jacobi-preconditioned residual.

    Each node's state row is aggregated together with its incoming messages to avoid a join.
    """
    scaled_residual = F.struct("id", F.expr("residual / diagonal AS probe"))
    block_vectors = (
        state.groupBy(F.col("is_hub").alias("from_hub"), "block")
        .agg(F.sort_array(F.collect_list(scaled_residual))["probe"].alias("probes"))
        .selectExpr("*", f"explode(sequence(0L, {parts - 1})) AS part")
    )
    messages = edges.join(block_vectors.hint("shuffle_hash"), _TILE_KEY).selectExpr(
        *_NODE_KEY, f"-{damping}D * strength * probes[slot] AS response"
    )
    node_state = state.withColumn("response", F.col("residual"))
    aggregations = (
        F.expr(f"sum({name}) AS {name}")
        for name in node_state.columns
        if name not in _NODE_KEY
    )
    return (
        node_state.unionByName(messages, allowMissingColumns=True)
        .groupBy(*_NODE_KEY)
        .agg(*aggregations)
    )


def _update_state(state: DataFrame, beta: float, step_size: float) -> DataFrame:
    direction_expr = f"(residual / diagonal + {beta}D * direction)"
    effect_expr = f"(response + {beta}D * effect)"
    return state.selectExpr(
        *_NODE_KEY,
        "weight",
        "block",
        "diagonal",
        f"flow + {step_size}D * {direction_expr} AS flow",
        f"residual - {step_size}D * {effect_expr} AS residual",
        f"{direction_expr} AS direction",
        f"{effect_expr} AS effect",
    )
