"""Hamming distance search over 64-bit fingerprints, using a hierarchical index in Gray code order.

Neighbors in Gray order share most of their leading bits (Tang et al., 2015). Consecutive runs form the nodes of a
tree, and each node stores the bits common to its run as ``ones`` and ``zeros`` masks. A child extends its parent's
masks, so the lower bound on the distance between two nodes grows with depth. Once it exceeds the maximum distance,
all pairs below those nodes are pruned.

Fingerprints within distance d match on at least one of any d + 1 bit blocks. The index therefore stores each one d + 1
times, each with a different leading block, and searches only within a *bucket* of equal leading blocks. Spark traverses
the tree down to *pages*, whose size is bounded regardless of bucket size, and tasks traverse the remaining levels.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.sources.workspace import stage

PAGE_ENTRIES = 10_000

# The fan-out is 2**_FANOUT_BITS above the page level, and two within a page.
_FANOUT_BITS = 4
_PAIR_BATCH_SIZE = 2**16
_PAGE_SCHEMA = "first long, last long, ones long, zeros long, buckets array<long>, fingerprints array<long>"


class _TreeLevel(NamedTuple):
    """One level of the tree, holding each node's bucket range and masks of the bits shared by all its entries."""

    first: np.ndarray
    last: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, page_entries: int = PAGE_ENTRIES
) -> DataFrame:
    """Return edges (``source``, ``target``) between the distinct values of the long column ``fingerprint``.

    The edges have the same connected components as the graph of all pairs within ``max_distance`` bits. Each page
    pair emits only a spanning forest of its matches, so a dense cluster never expands into all of its pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    partitioned = _build_index_entries(
        fingerprints, max_distance + 1
    ).repartitionByRange("bucket", "rank")
    sorted_entries = partitioned.sortWithinPartitions("bucket", "rank").drop("rank")
    paginated = sorted_entries.mapInArrow(
        partial(_paginate, page_entries), _PAGE_SCHEMA
    )
    # Range boundaries are sampled, so materialize the pages before anything depends on them.
    pages = stage(
        paginated.withColumns(
            {
                "range": F.spark_partition_id(),
                "page": F.monotonically_increasing_id() % 2**33,
            }
        )
    )
    partition_count, max_pages = pages.agg(
        F.zeroifnull(F.max("range")) + 1, F.zeroifnull(F.max("page")) + 1
    ).first()
    pages = pages.withColumn(
        "node", F.col("range").cast("long") * max_pages + F.col("page")
    )

    pairs = _find_candidate_page_pairs(pages, partition_count * max_pages, max_distance)
    for side in ("left", "right"):
        content = F.struct("buckets", "fingerprints").alias(f"{side}_page")
        pairs = pairs.join(pages.select(F.col("node").alias(side), content), side)
    return pairs.mapInArrow(
        partial(_link_pages, max_distance), "source long, target long"
    )


def _build_index_entries(fingerprints: DataFrame, block_count: int) -> DataFrame:
    """Emit each fingerprint once per block, with the Gray ``rank`` of its bits rotated to put that block first."""
    width = min(64 // block_count, 32)
    rotated = F.expr(
        f"shiftleft(fingerprint, block * {width}) | shiftrightunsigned(fingerprint, 64 - block * {width})"
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(range(block_count)))).alias("block")
    )
    entries = entries.withColumn("rank", rotated)
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    bucket = F.shiftleft(F.col("block").cast("long"), width) + F.shiftrightunsigned(
        "rank", 64 - width
    )
    return entries.select(bucket.alias("bucket"), "rank", "fingerprint")


def _paginate(
    page_entries: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), page_entries):
            buckets, values = (
                column.to_numpy() for column in batch.slice(start, page_entries).columns
            )
            node = _TreeLevel(
                buckets[0],
                buckets[-1],
                np.bitwise_and.reduce(values),
                np.bitwise_and.reduce(~values),
            )
            page = {**node._asdict(), "buckets": buckets, "fingerprints": values}
            yield pa.record_batch({name: [value] for name, value in page.items()})


def _find_candidate_page_pairs(
    pages: DataFrame, node_count: int, max_distance: int
) -> DataFrame:
    """Traverse from the root and return the page pairs (``left`` <= ``right``) that cannot be pruned by their masks."""

    def is_child_of(parent: str, child: str) -> Column:
        return F.shiftright(f"{child}.node", _FANOUT_BITS) == F.col(parent)

    min_distance = F.expr(
        "bit_count((one.ones & other.zeros) | (one.zeros & other.ones))"
    )
    is_candidate = F.expr("one.node <= other.node AND one.last >= other.first") & (
        min_distance <= max_distance
    )
    aggregates = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip(
            (F.min, F.max, F.bit_and, F.bit_and), _TreeLevel._fields
        )
    ]

    pairs = pages.sparkSession.range(0, 1, 1, 1).selectExpr("id AS left", "id AS right")
    for shift in reversed(range(0, node_count.bit_length(), _FANOUT_BITS)):
        nodes = (
            pages.groupBy(F.shiftright("node", shift).alias("node"))
            .agg(*aggregates)
            .select(F.struct("*"))
        )
        children = pairs.join(nodes.toDF("one"), is_child_of("left", "one"))
        children = children.join(
            nodes.toDF("other"), is_child_of("right", "other") & is_candidate
        )
        pairs = children.selectExpr("one.node AS left", "other.node AS right")
    return pairs


def _link_pages(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, *pages in zip(
            *(batch[name] for name in ("left", "right", "left_page", "right_page"))
        ):
            sides = [
                (
                    page["buckets"].values.to_numpy(),
                    page["fingerprints"].values.to_numpy(),
                )
                for page in pages
            ]
            height = max(len(values) - 1 for _, values in sides).bit_length()
            fingerprints, vertex_ids = np.unique(
                np.concatenate([values for _, values in sides]), return_inverse=True
            )
            left_vertices, right_vertices = np.split(vertex_ids, [len(sides[0][1])])
            roots = np.arange(len(fingerprints))
            for left_idx, right_idx in _find_close_entry_pairs(
                *(_build_page_tree(*side, height) for side in sides),
                left == right,
                max_distance,
            ):
                _union_sets(roots, left_vertices[left_idx], right_vertices[right_idx])
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "source": fingerprints[roots[non_roots]],
                    "target": fingerprints[non_roots],
                }
            )


def _build_page_tree(
    buckets: np.ndarray, values: np.ndarray, height: int
) -> list[_TreeLevel]:
    """Build a page's tree levels, from the leaf entries up to the root."""
    levels = [
        _TreeLevel(buckets, buckets, values.view(np.uint64), ~values.view(np.uint64))
    ]
    for _ in range(height):
        starts = np.arange(0, len(levels[-1].first), 2)
        reducers = (np.minimum, np.maximum, np.bitwise_and, np.bitwise_and)
        levels.append(
            _TreeLevel(
                *(
                    reducer.reduceat(field, starts)
                    for reducer, field in zip(reducers, levels[-1])
                )
            )
        )
    return levels


def _find_close_entry_pairs(
    left_tree: list[_TreeLevel],
    right_tree: list[_TreeLevel],
    same_page: bool,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching entry pairs in two pages. Traversal is depth-first and batched to bound memory."""
    stack = [(len(left_tree) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        left, right = left_tree[level], right_tree[level]
        is_valid = (
            (left_idx < len(left.first))
            & (right_idx < len(right.first))
            & ((left_idx <= right_idx) | (not same_page))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        differing_bits = (left.ones[left_idx] & right.zeros[right_idx]) | (
            left.zeros[left_idx] & right.ones[right_idx]
        )
        is_candidate = (left.last[left_idx] >= right.first[right_idx]) & (
            np.bitwise_count(differing_bits) <= max_distance
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if level == 0:
            yield left_idx, right_idx
            continue
        left_idx = (2 * left_idx[:, None] + [0, 0, 1, 1]).ravel()
        right_idx = (2 * right_idx[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
            stack.append(
                (
                    level - 1,
                    left_idx[start : start + _PAIR_BATCH_SIZE],
                    right_idx[start : start + _PAIR_BATCH_SIZE],
                )
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
