"""Traversal of parent-child hierarchies of arbitrary depth, with cycle handling.

Both operators expect one row per ``node`` with its ``parent``. A node is a root if its parent is
null or missing from the table. They use pointer doubling: each iteration doubles the jump distance,
so the table stays at one row per node and the iteration count is logarithmic in the longest path.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.blocked import (
    RunningAggregate,
    max_before,
    with_running_aggregates,
)
from macropanel.operators.lookups import lookup
from macropanel.scratch import materialize, materialize_measuring

# Maximum cycle nodes per window partition, so that a long cycle is split across tasks.
LOOP_STRETCH = 100_000


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's root as ``end`` and its distance to that root as ``links``.

    Nodes that are in a cycle or lead into one are excluded.
    """
    is_unresolved = F.col("jump").isNotNull()
    state = _with_jump_pointer(links).select(
        "node",
        "jump",
        F.coalesce("jump", "node").alias("end"),
        is_unresolved.cast("bigint").alias("links"),
    )
    prev_unfinished = None
    while True:
        state, metrics = materialize_measuring(
            _join_jump_target(state, "jump", "end", "links").select(
                "node",
                "ahead.jump",
                F.coalesce("ahead.end", "end").alias("end"),
                (F.col("links") + F.zeroifnull("ahead.links")).alias("links"),
            ),
            "chains",
            unfinished=F.count("jump"),
        )
        # Each iteration resolves at least one node, unless all remaining paths lead into cycles.
        if metrics["unfinished"] in (0, prev_unfinished):
            return state.filter(~is_unresolved).drop("jump")
        prev_unfinished = metrics["unfinished"]


def roll_up(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sum ``sum_cols`` over each node and all of its descendants.

    Each descendant is counted once, even in a cycle. ``height`` is the maximum number of edges
    from a descendant to the node.
    """
    state = _with_jump_pointer(nodes).withColumns(
        {
            "height": F.lit(0).cast("bigint"),
            "least": F.struct("node", F.lit(0).cast("bigint").alias("links")),
        }
    )
    reach, prev_reached, finalized_dfs = 1, None, []
    # Nodes with no incoming or outgoing jump pointer are excluded from later iterations.
    is_finalized = ~F.col("reached") & F.col("jump").isNull()
    while True:
        state, metrics = materialize_measuring(
            _pointer_doubling_step(state, sum_cols, reach),
            "hierarchy",
            reached=F.count_if("reached"),
            unsettled=F.count_if(F.col("reached") & F.col("new_least")),
        )
        # The set of jump targets shrinks on every iteration until only cycle nodes remain.
        if metrics["reached"] in (0, prev_reached) and metrics["unsettled"] == 0:
            acyclic_dfs = [
                df.select("node", *sum_cols, "height")
                for df in (*finalized_dfs, state.filter(~F.col("reached")))
            ]
            cycle_dfs = [_cycle_totals(state, sum_cols)] if metrics["reached"] else []
            return functools.reduce(DataFrame.unionByName, acyclic_dfs + cycle_dfs)
        finalized_dfs.append(state.filter(is_finalized))
        state, reach, prev_reached = (
            state.filter(~is_finalized),
            2 * reach,
            metrics["reached"],
        )


def _with_jump_pointer(links: DataFrame) -> DataFrame:
    """Initialize the ``jump`` pointer to the parent, or null if the parent is not in the table."""
    return _left_join_nullable_key(
        links,
        "parent",
        links.select(F.col("node").alias("parent"), F.col("node").alias("jump")),
    )


def _join_jump_target(state: DataFrame, *columns: str) -> DataFrame:
    """Add an ``ahead`` struct containing ``columns`` from each node's jump target."""
    return _left_join_nullable_key(
        state,
        "jump",
        state.select(F.col("node").alias("jump"), F.struct(*columns).alias("ahead")),
    )


def _left_join_nullable_key(
    rows: DataFrame, join_key: str, right_df: DataFrame
) -> DataFrame:
    """Left join on ``join_key``. Rows with a null key bypass the join to avoid skew."""
    joined_df = rows.filter(F.col(join_key).isNotNull()).join(
        right_df, join_key, "left"
    )
    return joined_df.unionByName(
        rows.filter(F.col(join_key).isNull()), allowMissingColumns=True
    )


def _pointer_doubling_step(
    state: DataFrame, sum_cols: Sequence[str], reach: int
) -> DataFrame:
    """Run one pointer-doubling iteration.

    On input, jumps span ``reach`` edges and sums cover all descendants closer than that. ``least``
    tracks the smallest node ID traversed and its distance, and converges to the cycle's ID.
    """
    incoming_totals = state.groupBy(F.col("jump").alias("node")).agg(
        F.struct(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("height").alias("height"),
        ).alias("inflow")
    )
    target_min_node = F.col("ahead.least").withField(
        "links", F.col("ahead.least.links") + reach
    )
    own_values = F.struct(*sum_cols) if reach == 1 else F.col("own")
    return (
        _join_jump_target(state, "jump", "least")
        .join(incoming_totals, "node", "left")
        .select(
            "node",
            "parent",
            "ahead.jump",
            own_values.alias("own"),
            *(
                (F.col(name) + F.zeroifnull(f"inflow.{name}")).alias(name)
                for name in sum_cols
            ),
            F.greatest("height", F.col("inflow.height") + reach).alias("height"),
            F.least("least", target_min_node).alias("least"),
            (F.col("ahead.least.node") < F.col("least.node")).alias("new_least"),
            F.col("inflow").isNotNull().alias("reached"),
        )
    )


def _cycle_totals(state: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Recompute totals and heights for cycle nodes, which pointer doubling overcounts.

    All nodes in a cycle share the same descendants: the cycle itself and its attached subtrees.
    """
    in_cycle = F.col("reached")
    cycle_positions = state.filter(in_cycle).select(
        "node", F.col("least.node").alias("loop"), F.col("least.links").alias("place")
    )
    own_values = state.filter(in_cycle).select(
        "node", "own.*", F.lit(0).alias("height")
    )
    subtree_totals = state.filter(~in_cycle).select(
        F.col("parent").alias("node"), *sum_cols, (F.col("height") + 1).alias("height")
    )
    cycle_nodes = materialize(
        own_values.unionByName(subtree_totals)
        .groupBy("node")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("height").alias("height"),
        )
        .join(cycle_positions, "node"),
        "loops",
    )

    # Paths entering the cycle at a higher position reach the node directly; lower ones wrap around.
    depth = F.col("height") + F.col("place")
    block = F.floor(F.col("place") / LOOP_STRETCH)
    max_depth_after = RunningAggregate(depth, F.max, F.greatest, F.desc)
    max_depths = with_running_aggregates(
        cycle_nodes,
        ["loop"],
        ["place"],
        block,
        straight=max_depth_after,
        around=max_before(depth),
    )
    totals = cycle_nodes.groupBy("loop").agg(
        F.count("*").alias("length"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    height = F.greatest(depth, "straight", F.col("around") + F.col("length")) - F.col(
        "place"
    )
    return lookup(max_depths.drop(*sum_cols), totals, ["loop"]).select(
        "node", *sum_cols, height.alias("height")
    )
