"""Depth-first ordering of reply trees of any size and depth.

A node is keyed by ``thread`` and ``number``; ``parent`` is its parent's number, or null for the root. Its offset from
its parent is one plus the subtree sizes of its earlier siblings. Small threads are ordered in memory in a single task,
from their parent arrays. Large threads are never collected and use pointer jumping instead: each iteration doubles the
jump distance, so a chain of a million replies takes twenty iterations.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanledger.operators.cumulative import running_total
from spanledger.operators.joins import join_lookup
from spanledger.sources.workspace import stage

MAX_IN_MEMORY_NODES = 10_000

_NODE_KEYS = ["thread", "number"]


def depth_first_positions(
    nodes: DataFrame, max_in_memory_nodes: int = MAX_IN_MEMORY_NODES
) -> DataFrame:
    """Compute each node's 1-based ``position`` in a pre-order traversal, with siblings ordered by number.

    A thread's nodes must be numbered consecutively from 1, parents before children, with node 1 as the only root.
    """
    large_threads = stage(
        nodes.filter(F.col("number") == max_in_memory_nodes + 1).select("thread")
    )
    if large_threads.isEmpty():
        return _compute_positions_in_memory(nodes)
    small_trees, large_trees = (
        join_lookup(nodes, large_threads, ["thread"], how)
        for how in ("left_anti", "left_semi")
    )
    return _compute_positions_in_memory(small_trees).union(
        _compute_positions_distributed(large_trees)
    )


def _compute_positions_in_memory(nodes: DataFrame) -> DataFrame:
    threads = nodes.groupBy("thread").agg(
        F.sort_array(F.collect_list(F.struct("number", "parent"))).alias("nodes")
    )
    positions = F.arrow_udf(_traverse_threads, "array<long>")("nodes.parent").alias(
        "position"
    )
    return threads.select(
        "thread",
        F.inline_outer(F.arrays_zip(F.col("nodes.number").alias("number"), positions)),
    )


def _traverse_threads(threads: pa.Array) -> pa.Array:
    def compute_positions(parents: list[int | None]) -> list[int]:
        replies = list(enumerate(parents))[1:]
        subtree_sizes = [1] * len(parents)
        for node, parent in reversed(replies):
            subtree_sizes[parent - 1] += subtree_sizes[node]
        positions, next_child_position = [1], [2]
        for node, parent in replies:
            positions.append(next_child_position[parent - 1])
            next_child_position.append(positions[node] + 1)
            next_child_position[parent - 1] += subtree_sizes[node]
        return positions

    return pa.array(map(compute_positions, threads.to_pylist()), pa.list_(pa.int64()))


def _compute_positions_distributed(nodes: DataFrame) -> DataFrame:
    subtree_sizes = _run_pointer_jumping(
        nodes.withColumn("amount", F.lit(1).cast("long")), _add_descendants
    )
    sibling_totals = running_total(
        subtree_sizes, ["thread", "parent"], "number", F.col("amount")
    )
    offsets = sibling_totals.select(
        *_NODE_KEYS, "parent", (F.col("running") - F.col("amount") + 1).alias("amount")
    )
    return _run_pointer_jumping(offsets, _add_ancestors).select(*_NODE_KEYS, "amount")


def _run_pointer_jumping(
    nodes: DataFrame, accumulate: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Accumulate ``amount``, doubling the ``jump`` distance each iteration until every pointer is past the root."""
    state = stage(nodes.withColumn("jump", F.col("parent")))
    while not state.filter(F.col("jump").isNotNull()).isEmpty():
        # Join finished nodes to themselves to avoid skew on a null join key.
        keyed = state.withColumn("target", F.coalesce("jump", "number"))
        targets = state.select(
            "thread",
            F.col("number").alias("target"),
            F.struct("jump", "amount").alias("ahead"),
        )
        updated = accumulate(join_lookup(keyed, targets, ["thread", "target"]), state)
        state = stage(
            updated.withColumn("jump", F.col("ahead.jump")).select(*state.columns)
        )
    return state


def _add_descendants(joined: DataFrame, state: DataFrame) -> DataFrame:
    subtotals = state.groupBy("thread", F.col("jump").alias("number")).agg(
        F.sum("amount").alias("arriving")
    )
    return joined.join(subtotals, _NODE_KEYS, "left").withColumn(
        "amount", F.col("amount") + F.zeroifnull("arriving")
    )


def _add_ancestors(joined: DataFrame, _: DataFrame) -> DataFrame:
    return joined.withColumn(
        "amount", F.col("amount") + F.nvl2("jump", "ahead.amount", F.lit(0))
    )
