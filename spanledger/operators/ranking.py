"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_column``.

    Spark applies a row number limit both before and after the shuffle. Each task therefore shuffles at most
    ``n`` rows per key, so a skewed key does not overload a single partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Tied rows should be interchangeable, as any may be chosen."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently loaded row for each key."""
    return first_per_key(df, keys, [F.desc("_inserted_timestamp")])
