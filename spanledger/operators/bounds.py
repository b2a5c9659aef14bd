"""Compute column bounds up front so that later scans get literal predicates and can skip files."""

from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from spanledger.operators.sizing import is_broadcastable

MAX_RANGES = 32

# Gaps are detected between equal-width buckets, which limits the rows collected to the driver.
_NUM_BUCKETS = 4096


def get_column_bounds(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the column's min and max as typed literals. Both are null if it has no non-null values."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        # Collect as epoch microseconds, since PySpark would convert timestamps to the driver's local time zone.
        low, high = get_column_bounds(
            df.select(F.unix_micros(column).alias(column)), column
        )
        return F.timestamp_micros(low), F.timestamp_micros(high)
    low, high = df.agg(F.min(column), F.max(column)).first()
    return F.lit(low).cast(data_type), F.lit(high).cast(data_type)


def get_column_max(df: DataFrame, column: str) -> Column:
    """Return the column's max as a literal, which is null if it has no non-null values."""
    return get_column_bounds(df, column)[1]


def covering_ranges(values: DataFrame) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover an integer column, excluding the widest gaps."""
    numbers = values.toDF("number").dropna()
    low, high = numbers.agg(F.min("number"), F.max("number")).first()
    if low is None:
        return []
    bucket = F.call_function("div", "number", F.lit((high - low) // _NUM_BUCKETS + 1))
    bounds = sorted(
        numbers.groupBy(bucket.alias("slot"))
        .agg(F.min("number"), F.max("number"))
        .drop("slot")
        .collect()
    )
    gaps = [
        (end, start) for (_, end), (start, _) in pairwise(bounds) if start > end + 1
    ]
    widest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(batched([low, *chain.from_iterable(widest_gaps), high], 2))


def prune_to_ranges(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Prune a large table to the ranges that cover the values in ``keys_df`` before a join on ``column``.

    Integer and timestamp columns use multiple ranges, so one very old value does not force a scan of all later data.
    """
    if is_broadcastable(df):
        return df
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        ranges, to_bound = (
            covering_ranges(keys_df.select(F.unix_micros(column))),
            F.timestamp_micros,
        )
    elif isinstance(data_type, IntegralType):
        ranges, to_bound = covering_ranges(keys_df.select(column)), F.lit
    else:
        return df.filter(F.col(column).between(*get_column_bounds(keys_df, column)))
    predicates = (
        F.col(column).between(to_bound(F.lit(low)), to_bound(F.lit(high)))
        for low, high in ranges
    )
    return df.filter(reduce(or_, predicates, F.lit(False)))
