"""Skew-aware lookup, many-to-many and as-of joins."""

import math
from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanledger.functions.time import floor_time, shift_timestamp
from spanledger.operators.bounds import prune_to_ranges
from spanledger.operators.sizing import estimate_input_bytes, is_broadcastable

# Skew detection samples about this many input bytes, or this fraction of the input if that is larger.
SKEW_SAMPLE_BYTES = 32 * 2**20
MIN_SAMPLE_FRACTION = 1e-4

# A skewed key is split into salt buckets no larger than the average shuffle partition divided by this factor.
SALT_BUCKETS_PER_PARTITION = 4


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with few rows per key. Null keys never match.

    The join strategy depends on the input sizes. A small lookup is broadcast. If only ``facts`` is small, its keys
    are broadcast to filter the lookup before any shuffle. If both sides are large, skewed keys are salted: their
    fact rows are distributed across salt buckets and their lookup rows are replicated to each bucket.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        where: An additional join condition on the non-key columns of both sides.
        like: A DataFrame with a key distribution similar to ``facts`` that is cheaper to scan, such as the facts
            before parsing or deduplication. It affects only which keys are salted, never the result.
    """
    if is_broadcastable(lookup):
        return _join(facts, F.broadcast(lookup), on, how, where)
    if is_broadcastable(facts):
        filtered_lookup = _join(
            lookup, F.broadcast(facts.select(*on).distinct()), on, "left_semi", None
        )
        return _join(facts, filtered_lookup, on, how, where)
    salt = Salt(facts if like is None else like, on)
    return _join(
        salt.deal(facts), salt.copy(lookup), [*on, *salt.columns], how, where
    ).drop(*salt.columns)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. Large tables are range-pruned on the first key column."""
    return join_lookup(
        prune_to_ranges(df, keys_df.columns[0], keys_df),
        keys_df,
        keys_df.columns,
        "left_semi",
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Inner join two DataFrames, salting each side's skewed keys and replicating the other side's matching rows."""
    left_salt = Salt(left, on, "_left_salt")
    right_salt = Salt(right, on, "_right_salt")
    salt_columns = [*left_salt.columns, *right_salt.columns]
    salted_dfs = right_salt.copy(left_salt.deal(left)), left_salt.copy(
        right_salt.deal(right)
    )
    return _join(*salted_dfs, [*on, *salt_columns], "inner", where).drop(*salt_columns)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    right_keys = {key: f"_right_{key}_key" for key in keys}
    conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class Salt:
    """An extra join key that splits each skewed key of ``df`` into buckets in proportion to its frequency.

    Add ``columns`` to the join keys. If no key is skewed, ``columns`` is empty and DataFrames are left unchanged.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], column: str = "_salt"
    ) -> None:
        self._key_hash = F.xxhash64(*keys)
        self._pieces = (
            {} if is_broadcastable(df) else _estimate_salt_buckets(df, self._key_hash)
        )
        self.columns = [column] if self._pieces else []

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The bucket is a hash of the row's values and its partition ID, which also spreads out exact duplicates.
        Unlike a random salt, this is deterministic across task retries.
        """
        num_buckets = F.col("_pieces")
        row_hash = F.hash(*df.columns, F.spark_partition_id())
        return self._with_salt(
            df, F.when(num_buckets.isNull(), 0).otherwise(F.pmod(row_hash, num_buckets))
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._with_salt(
            df, F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("_pieces") - 1)))
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self._pieces:
            return df
        skew_profile = pa.table(
            {"_key_hash": list(self._pieces), "_pieces": list(self._pieces.values())}
        )
        skewed_keys = F.broadcast(df.sparkSession.createDataFrame(skew_profile))
        joined = df.join(skewed_keys, self._key_hash == F.col("_key_hash"), "left")
        return joined.withColumn(self.columns[0], salt).drop(*skew_profile.column_names)


def _estimate_salt_buckets(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the number of salt buckets per skewed key. The total bucket count bounds the number of skewed keys."""
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(
        1.0,
        max(SKEW_SAMPLE_BYTES / (estimate_input_bytes(df) + 1), MIN_SAMPLE_FRACTION),
    )
    sample = df.select(key_hash.alias("key")).sample(fraction, seed=0)
    counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(total_buckets + 1)
    )
    bucket_size = counts.pop(None, 0) / total_buckets
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > max(bucket_size, 1)
    }


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    event_time: str,
    valid_from: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join each fact to the latest ``history`` row at or before it, looking back at most ``tolerance``.

    ``event_time`` and ``valid_from`` name the timestamp columns of ``facts`` and ``history``, respectively.
    ``history`` must have one row per key and timestamp. Time is split into buckets of width ``tolerance``. A history
    row can match only in its own bucket and the next, so each fact is compared with at most two buckets of its
    key's history, however long that history is.
    """
    bucket = floor_time(valid_from, tolerance)
    bucket_window = Window.partitionBy(*on, "_period").orderBy(valid_from)
    intervals = history.withColumn(
        "_period", F.explode(F.array(bucket, shift_timestamp(bucket, tolerance)))
    )
    intervals = intervals.withColumn(
        "_replaced_at", F.lead(valid_from).over(bucket_window)
    )
    is_current = F.col("_replaced_at").isNull() | (
        F.col(event_time) < F.col("_replaced_at")
    )
    is_valid = (
        F.col(event_time).between(
            F.col(valid_from), shift_timestamp(valid_from, tolerance)
        )
        & is_current
    )
    bucketed_facts = facts.withColumn("_period", floor_time(event_time, tolerance))
    return join_lookup(
        bucketed_facts, intervals, [*on, "_period"], where=is_valid
    ).drop("_period", "_replaced_at")
