"""Bridge volume reports by time, platform, destination and token."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanledger.functions.money import to_cents, total
from spanledger.functions.time import utc_date, utc_month, utc_week
from spanledger.operators.ranking import top_n_per_key
from spanledger.operators.series import fill_dates
from spanledger.plans.bridge.chains import standardize_chain_names
from spanledger.plans.reports.transfers import (
    get_current_transfers,
    get_dated_transfers,
)
from spanledger.sources.catalog import Sources

DAYS_PER_WEEK = 7


def compute_route_volume(activity: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate daily metrics by platform and standardized chain name. USD sums exclude ``unpriced`` transfers."""
    transfers = get_dated_transfers(activity).select(
        "_id",
        "block_timestamp",
        "platform",
        "destination_chain",
        "sender",
        "usd",
        "token_is_verified",
    )
    by_day_route = standardize_chain_names(transfers, aliases).groupBy(
        utc_date("block_timestamp").alias("day"),
        "platform",
        F.col("destination_chain").alias("chain"),
    )
    return by_day_route.agg(
        F.count("*").alias("transfers"),
        F.count_distinct("sender").alias("senders"),
        F.count_if(F.col("usd").isNull()).alias("unpriced"),
        total("usd").alias("volume_usd"),
        total(F.when(F.col("token_is_verified"), F.col("usd"))).alias("verified_usd"),
    )


def compute_volume_rollup(activity: DataFrame) -> DataFrame:
    """Roll up metrics by month, platform and destination. ``level`` is the number of dimensions a row is grouped by."""
    dimensions = ("month", "platform", "destination_chain")
    transfers = get_dated_transfers(activity).withColumn(
        "month", utc_month("block_timestamp")
    )
    # A rollup of empty input returns no rows. An all-null row, ignored by the aggregates, preserves the grand total.
    placeholder_row = activity.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).cast("date").alias("month")
    )
    padded = transfers.unionByName(placeholder_row, allowMissingColumns=True)
    totals = padded.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
        F.count("block_timestamp").alias("transfers"),
        F.count_distinct("sender").alias("senders"),
        F.count_distinct("token_address").alias("tokens"),
        total("usd").alias("volume_usd"),
    )
    filtered_totals = totals.filter((F.col("transfers") > 0) | (F.col("level") == 0))
    return filtered_totals.select(
        "level", *dimensions, "transfers", "senders", "tokens", "volume_usd"
    )


def get_top_tokens(activity: DataFrame, count: int) -> DataFrame:
    """Return each chain's top ``count`` verified tokens by USD volume, with their share of its verified volume."""
    verified_transfers = get_current_transfers(activity).filter(
        F.col("token_is_verified")
        & F.col("token_address").isNotNull()
        & (F.col("usd") > 0)
    )
    token_totals = verified_transfers.groupBy("destination_chain", "token_address").agg(
        F.count("*").alias("transfers"), F.sum("usd").alias("volume_usd")
    )
    chain_totals = verified_transfers.groupBy("destination_chain").agg(
        F.sum("usd").alias("chain_usd")
    )
    # Rank by whole cents so that floating-point summation order does not reorder near-equal totals.
    sort_order = [to_cents(F.col("volume_usd")).desc(), "token_address"]
    top_tokens = top_n_per_key(
        token_totals, ["destination_chain"], sort_order, count, "token_rank"
    ).join(chain_totals, "destination_chain")
    share = (F.col("volume_usd") / F.col("chain_usd")).alias("chain_share")
    return top_tokens.select(
        "destination_chain",
        "token_rank",
        "token_address",
        "transfers",
        "volume_usd",
        share,
    )


def compute_weekly_shares(activity: DataFrame) -> DataFrame:
    """Compute each platform version's weekly volume, share of the weekly total and week-over-week ratio."""
    weekly_totals = (
        get_dated_transfers(activity)
        .groupBy(utc_week("block_timestamp").alias("week"), "platform", "version")
        .agg(F.count("*").alias("transfers"), total("usd").alias("volume_usd"))
    )
    version_window = Window.partitionBy("platform", "version").orderBy("week")
    is_consecutive_week = (
        F.datediff("week", F.lag("week").over(version_window)) == DAYS_PER_WEEK
    )
    return weekly_totals.withColumns(
        {
            "volume_share": F.try_divide(
                "volume_usd", F.sum("volume_usd").over(Window.partitionBy("week"))
            ),
            "growth": F.when(
                is_consecutive_week,
                F.try_divide("volume_usd", F.lag("volume_usd").over(version_window)),
            ),
        }
    )


def compute_rolling_volume(activity: DataFrame) -> DataFrame:
    """Compute daily, seven-day and cumulative metrics per chain, from its first day to the dataset's last day.

    The seven-day distinct sender count avoids collecting sets. Each of a sender's active days counts for a week
    or until their next active day, whichever comes first, so each sender is counted exactly once per window.
    """
    chain_col = "destination_chain"
    sender_days = (
        get_dated_transfers(activity)
        .groupBy(chain_col, "sender", utc_date("block_timestamp").alias("day"))
        .agg(F.count("*").alias("transfers"), F.sum("usd").alias("usd"))
    )
    # Every window partition below has at most one row per calendar day.
    next_active_day = F.lead("day").over(
        Window.partitionBy(chain_col, "sender").orderBy("day")
    )
    days_counted = F.when(
        F.col("sender").isNotNull(),
        F.least(F.datediff(next_active_day, "day"), F.lit(DAYS_PER_WEEK)),
    )
    daily_totals = (
        sender_days.withColumn("stay", days_counted)
        .groupBy(chain_col, "day")
        .agg(
            F.sum("transfers").alias("transfers"),
            total("usd").alias("volume_usd"),
            *(
                F.count_if(F.col("stay") > offset).alias(f"staying_{offset}")
                for offset in range(DAYS_PER_WEEK)
            ),
        )
    )
    chain_window = Window.partitionBy(chain_col).orderBy("day")
    return fill_dates(daily_totals, [chain_col], "day").select(
        chain_col,
        "day",
        "transfers",
        "volume_usd",
        F.sum("volume_usd")
        .over(chain_window.rowsBetween(1 - DAYS_PER_WEEK, 0))
        .alias("volume_7d"),
        F.sum("volume_usd").over(chain_window).alias("volume_to_date"),
        sum(
            F.lag(f"staying_{offset}", offset, 0).over(chain_window)
            for offset in range(DAYS_PER_WEEK)
        ).alias("senders_7d"),
    )


def daily_route_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report transfers, senders and USD volume for each day, platform and standardized destination chain."""
    read = Sources(spark, source_dir).read
    return compute_route_volume(read("bridge_activity"), read("chain_aliases"))


def volume_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report volume by month, platform and destination, with subtotals and a grand total."""
    return compute_volume_rollup(Sources(spark, source_dir).read("bridge_activity"))


def top_tokens_per_chain(
    spark: SparkSession, source_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank the top verified tokens by USD volume for each destination chain."""
    return get_top_tokens(Sources(spark, source_dir).read("bridge_activity"), count)


def platform_weekly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each platform version's share of weekly USD volume and its week-over-week growth."""
    return compute_weekly_shares(Sources(spark, source_dir).read("bridge_activity"))


def rolling_chain_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a gap-filled daily time series with seven-day and cumulative metrics for each destination chain."""
    return compute_rolling_volume(Sources(spark, source_dir).read("bridge_activity"))
