"""Conform the protocol feeds to a common schema, and select the deliveries that a load must read.

A delivery is one feed row. A transfer (``_id``) can be delivered multiple times: as an exact duplicate, or as a
corrected version with a later ``_inserted_timestamp``.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.time import shift_timestamp
from spanledger.operators.bounds import get_column_max
from spanledger.operators.joins import join_lookup, filter_by_keys
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.bridge.storage import BLOCK_GROUP_KEY, EVENT_COLUMNS, ROW_KEY
from spanledger.settings import DEFAULT_RUN_SETTINGS, FEEDS, RunSettings
from spanledger.sources.catalog import Sources

DELIVERY_KEY = ("feed", *ROW_KEY)


def conform_feed(feed: DataFrame, feed_name: str, *extra_columns: str) -> DataFrame:
    """Conform a batch or streaming feed to the common schema, dropping feed-specific columns not in ``extra_columns``."""
    normalized = feed.withColumn(
        "destination_chain_id", F.col("destination_chain_id").cast("string")
    )
    symbol = (
        F.col("token_symbol")
        if "token_symbol" in feed.columns
        else F.lit(None).cast("string")
    )
    return normalized.select(
        F.lit(feed_name).alias("feed"),
        *EVENT_COLUMNS,
        symbol.alias("token_symbol"),
        "amount_unadj",
        F.col("_log_id").alias("_id"),
        F.col("inserted_timestamp").alias("_inserted_timestamp"),
        *extra_columns,
    )


def union_feeds(read_feed: Callable[[str], DataFrame]) -> DataFrame:
    """Conform and union all feeds, reading each by calling ``read_feed`` with its name."""
    return reduce(
        DataFrame.unionByName,
        (conform_feed(read_feed(feed_name), feed_name) for feed_name in FEEDS),
    )


def feed_priority() -> Column:
    """Return the priority of a delivery's feed; lower values take precedence."""
    return F.array_position(F.lit(list(FEEDS)), F.col("feed"))


def delivery_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating a transfer's deliveries: latest first, then by feed priority."""
    return [F.desc("_inserted_timestamp"), feed_priority()]


def get_global_cutoff(stored: DataFrame, lookback: timedelta) -> Column:
    """Return the latest stored load time minus the lookback, as a constant; null if the table is empty."""
    return shift_timestamp(get_column_max(stored, "_inserted_timestamp"), -lookback)


def with_platform_cutoff(
    deliveries: DataFrame, stored: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add ``cutoff``: the platform's latest stored load time minus the lookback, or null for a new platform."""
    cutoffs = stored.groupBy("platform").agg(
        shift_timestamp(F.max("_inserted_timestamp"), -lookback).alias("cutoff")
    )
    return join_lookup(deliveries, materialize_if_large(cutoffs), ["platform"])


def _is_within_lookback(cutoff: Column) -> Column:
    return cutoff.isNull() | (F.col("_inserted_timestamp") >= cutoff)


def select_incremental_deliveries(
    deliveries: DataFrame, stored: DataFrame, cutoff: Column, settings: RunSettings
) -> DataFrame:
    """Select all deliveries of each block group that has a delivery since the cutoff or in a feed being reloaded.

    A load replaces whole groups, so reading a late delivery without the group's earlier rows would delete them.
    """
    candidates = deliveries
    if settings.lookback_by_platform:
        candidates = with_platform_cutoff(deliveries, stored, settings.lookback)
        cutoff = F.col("cutoff")
    should_load = _is_within_lookback(cutoff) | F.col("feed").isin(
        list(settings.reload_feeds)
    )
    groups = materialize_if_large(
        candidates.filter(should_load).select(*BLOCK_GROUP_KEY).distinct()
    )
    return filter_by_keys(deliveries, groups)


def pooled_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deliveries of all feeds in the common schema, including duplicates and superseded versions."""
    return union_feeds(Sources(spark, source_dir).read)


def feed_lookback(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """List the deliveries that the next incremental load would read.

    ``as_sibling`` flags those from before the cutoff, which are read only to keep their block group complete.
    """
    sources = Sources(spark, source_dir)
    stored = sources.read("bridge_activity")
    cutoff = get_global_cutoff(stored, settings.lookback)
    deliveries = union_feeds(sources.read).select(*DELIVERY_KEY, *BLOCK_GROUP_KEY)
    return (
        select_incremental_deliveries(deliveries, stored, cutoff, settings)
        .distinct()
        .withColumn("as_sibling", ~_is_within_lookback(cutoff))
    )


def feed_lookback_by_platform(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """List the deliveries loaded since their platform's cutoff.

    ``missed_by_shared`` flags those that the global cutoff would skip, because their platform
    lags behind the others.
    """
    sources = Sources(spark, source_dir)
    stored = sources.read("bridge_activity")
    watermarks = materialize_if_large(
        stored.groupBy("platform").agg(
            F.max("_inserted_timestamp").alias("_inserted_timestamp")
        )
    )
    deliveries = union_feeds(sources.read).select(*DELIVERY_KEY, *BLOCK_GROUP_KEY)
    recent_deliveries = with_platform_cutoff(
        deliveries, watermarks, settings.lookback
    ).filter(_is_within_lookback(F.col("cutoff")))
    return recent_deliveries.distinct().withColumn(
        "missed_by_shared",
        ~_is_within_lookback(get_global_cutoff(watermarks, settings.lookback)),
    )
