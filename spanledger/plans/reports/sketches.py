"""Approximate aggregations using fixed-size sketches, which are built map-side before the shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanledger.functions.money import valid_usd_or_null
from spanledger.functions.time import utc_date
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.table import save_table

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# Tracking this many wallets keeps the frequent-items sketch's per-wallet count error below 0.04% of all rows.
MAX_TRACKED_WALLETS = 10_000


def build_sender_sketches(activity: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of senders per platform and day."""
    valid_activity = activity.dropna(subset=["sender", "block_timestamp"])
    # Hash first so that an empty string counts as a sender; the sketch would otherwise skip it.
    sketch = F.hll_sketch_agg(F.xxhash64(F.lower("sender")), HLL_LOG_REGISTERS)
    by_platform_day = valid_activity.groupBy(
        "platform", utc_date("block_timestamp").alias("day")
    )
    return by_platform_day.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate daily and 30-day distinct senders using only the output of ``build_sender_sketches``."""
    window_30d = (
        Window.partitionBy("platform").orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    )
    return sketches.select(
        "platform",
        "day",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("daily_senders"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_30d)).alias(
            "senders_30d"
        ),
    )


def estimate_usd_quantiles(activity: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of valid USD values, per chain and overall (null chain)."""
    percentiles = (50, 90, 99)
    priced = activity.select(
        "destination_chain", valid_usd_or_null().alias("usd")
    ).dropna(subset="usd")
    quantiles = F.percentile_approx(
        "usd", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return priced.rollup("destination_chain").agg(
        F.count("*").alias("priced_rows"),
        F.min("usd").alias("min_usd"),
        *(
            quantiles[index].alias(f"p{percentile}_usd")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("usd").alias("max_usd"),
    )


def find_frequent_senders(activity: DataFrame, share: float) -> DataFrame:
    """Find senders with at least ``share`` of a platform's rows, using a single-pass frequent-items sketch.

    The reporting threshold is 90% of ``share``, so that sketch error cannot cause false negatives.
    """
    share_threshold = 0.9 * share
    top_k = math.ceil(1.25 / share_threshold)
    max_items_tracked = max(MAX_TRACKED_WALLETS, math.ceil(50 / share))
    top_senders = F.call_function(
        "approx_top_k", F.lower("sender"), F.lit(top_k), F.lit(max_items_tracked)
    )
    by_platform = activity.dropna(subset="sender").groupBy("platform")
    candidates = by_platform.agg(
        F.count("*").alias("platform_rows"), top_senders.alias("leaders")
    ).select(
        "platform",
        F.inline("leaders").alias("sender", "estimated_rows"),
        "platform_rows",
    )
    return candidates.filter(
        F.col("estimated_rows") >= F.col("platform_rows") * share_threshold
    )


def approx_active_senders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sender sketches to the ``sender_sketches`` table and estimate active wallets from them."""
    sketches = build_sender_sketches(Sources(spark, source_dir).read("bridge_activity"))
    return estimate_active_senders(
        save_table(
            sketches, output_dir, "sender_sketches", Layout(sort_by=("platform", "day"))
        )
    )


def approx_usd_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distribution of transfer sizes in USD for each destination chain and overall."""
    return estimate_usd_quantiles(Sources(spark, source_dir).read("bridge_activity"))


def approx_heavy_senders(
    spark: SparkSession, source_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the bots and routers that send a large share of each platform's transfers."""
    return find_frequent_senders(
        Sources(spark, source_dir).read("bridge_activity"), share
    )
