"""Sessionize rows by key, starting a new session when consecutive rows are more than an inactivity gap apart.

Rows are pre-aggregated into time buckets as wide as the gap, since a key's rows in one bucket share a session.
Windows then process one row per bucket, so their size depends on the time range rather than a key's row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanledger.functions.time import floor_time, shift_timestamp


def sessionize(
    df: DataFrame, keys: Sequence[str], event_time: str, gap: timedelta
) -> DataFrame:
    """Return one row per session with its start and end timestamps."""
    buckets = df.groupBy(*keys, floor_time(event_time, gap).alias("_period"))
    intervals = buckets.agg(
        F.min(event_time).alias("session_start"), F.max(event_time).alias("session_end")
    )
    sessions = with_merged_session_start(intervals, keys, gap).groupBy(
        *keys, F.col("joint_start").alias("session_start")
    )
    return sessions.agg(F.max("session_end").alias("session_end"))


def with_merged_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``joint_start``, the start of the merged session, to each (``session_start``, ``session_end``) interval."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~(
        F.col("session_start") <= shift_timestamp(prev_max_end, gap)
    ).eqNullSafe(True)
    with_starts = intervals.withColumn(
        "joint_start", F.when(is_new_session, F.col("session_start"))
    )
    return with_starts.withColumn("joint_start", F.max("joint_start").over(window))
