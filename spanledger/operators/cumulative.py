"""Running totals and exact order statistics over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanledger.sources.workspace import checkpoint


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, amount: Column
) -> DataFrame:
    """Compute the cumulative sum of an integer ``amount``, grouped by ``keys`` and ordered by ``order_by``.

    Returns one row per group and ``order_by`` value, with ``amount`` (the sum at that value), ``running``
    (the inclusive cumulative sum) and ``overall`` (the group total).

    A plain window would sort each group in a single task. Instead, rows are range-partitioned evenly regardless of
    group size. Each partition is summed independently, then offset by the subtotals of the other partitions.
    """
    amounts = df.groupBy(*keys, order_by).agg(F.sum(amount).alias("amount"))
    # Range boundaries are sampled, so checkpoint to fix them before anything depends on the partition IDs.
    partitioned = checkpoint(
        amounts.repartitionByRange(*keys, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    segments = partitioned.withColumn("_piece", F.struct(*keys, "_slice"))

    # This window holds only one row for each partition that a group spans.
    group_window = Window.partitionBy(*(F.col("_piece")[key] for key in keys))
    running_subtotal = F.sum("_sum").over(group_window.orderBy("_piece._slice"))
    offsets = (
        segments.groupBy("_piece")
        .agg(F.sum("amount").alias("_sum"))
        .select(
            "_piece",
            (running_subtotal - F.col("_sum")).alias("_before"),
            (F.sum("_sum").over(group_window) - F.col("_sum")).alias("_elsewhere"),
        )
        .filter((F.col("_before") != 0) | (F.col("_elsewhere") != 0))
    )

    segment_window = Window.partitionBy(*keys, "_slice")
    running_window = segment_window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Safe to broadcast: only a partition's first and last groups can span partitions, so it has at most two offsets.
    return segments.join(F.broadcast(offsets), "_piece", "left").select(
        *keys,
        order_by,
        "amount",
        (F.sum("amount").over(running_window) + F.zeroifnull("_before")).alias(
            "running"
        ),
        (F.sum("amount").over(segment_window) + F.zeroifnull("_elsewhere")).alias(
            "overall"
        ),
    )


def rank_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values with their count, cumulative count and group size.

    These are the columns ``amount``, ``running`` and ``overall``. Group the result by ``keys`` and aggregate
    with ``percentile`` or ``median``.
    """
    return running_total(df.filter(F.col(column).isNotNull()), keys, column, F.lit(1))


def percentile(column: str, percent: int) -> Column:
    """Compute the nearest-rank percentile of ``rank_values`` output: rank ceil(n * percent / 100) of n values."""
    return F.min(
        F.when(F.col("running") * 100 >= F.col("overall") * percent, F.col(column))
    )


def median(column: str) -> Column:
    """Compute the median of ``rank_values`` output, averaging the two middle values if the count is even."""
    upper_middle = F.min(F.when(F.col("running") * 2 > F.col("overall"), F.col(column)))
    return percentile(column, 50) / 2 + upper_middle / 2
