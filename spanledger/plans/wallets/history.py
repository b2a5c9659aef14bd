"""Wallet profiles, cohort retention and destination addresses that receive funds from many wallets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanledger.functions.money import total
from spanledger.functions.time import DAY, to_microseconds, utc_date, utc_week
from spanledger.operators.cumulative import running_total
from spanledger.operators.series import fill_dates
from spanledger.operators.sessions import sessionize
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.reports.transfers import get_dated_transfers
from spanledger.sources.catalog import Sources


def get_wallet_transfers(activity: DataFrame) -> DataFrame:
    """Return dated transfers with a non-null sender, lowercased because addresses are case-insensitive."""
    return (
        get_dated_transfers(activity)
        .withColumn("sender", F.lower("sender"))
        .dropna(subset="sender")
    )


def count_peak_senders(transfers: DataFrame, window_duration: timedelta) -> DataFrame:
    """Return the peak distinct sender count per ``collector`` over a sliding window of ``window_duration``.

    Uses a sweep line to avoid pairwise comparison of transfers. A sender is active for ``window_duration``
    after each transfer. Each sender's overlapping intervals are merged into sessions, and the peak is the
    maximum running sum of session start (+1) and end (-1) events.
    """
    sessions = sessionize(
        transfers, ["collector", "sender"], "block_timestamp", window_duration
    )
    start_event = F.struct(
        F.unix_micros("session_start").alias("at"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        (F.unix_micros("session_end") + to_microseconds(window_duration) + 1).alias(
            "at"
        ),
        F.lit(-1).alias("change"),
    )
    events = sessions.select("collector", F.inline(F.array(start_event, end_event)))
    active_counts = running_total(events, ["collector"], "at", F.col("change"))
    return active_counts.groupBy("collector").agg(
        F.max("running").alias("peak_senders")
    )


def build_wallet_profiles(activity: DataFrame) -> DataFrame:
    """Summarise each sender's activity dates, volume, distinct chains and tokens, and most frequent destination."""
    dimensions = ("destination_chain", "token_address", "day")
    transfers = get_wallet_transfers(activity).withColumn(
        "day", utc_date("block_timestamp")
    )
    # Each wallet gets separate rows per chain, token and day. The day grouping set counts every transfer exactly once.
    subtotals = transfers.groupingSets(
        [["sender", dimension] for dimension in dimensions], "sender", *dimensions
    ).agg(
        F.count("*").alias("transfers"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
        F.sum("usd").alias("volume_usd"),
        F.max("usd").alias("largest_usd"),
    )
    is_day_group = F.col("day").isNotNull()
    chain = F.col("destination_chain")
    return subtotals.groupBy("sender").agg(
        F.sum(F.when(is_day_group, F.col("transfers"))).alias("transfers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("day").alias("active_days"),
        F.count(chain).alias("chains"),
        F.count("token_address").alias("tokens"),
        total(F.when(is_day_group, F.col("volume_usd"))).alias("volume_usd"),
        F.max("largest_usd").alias("largest_usd"),
        F.min_by(
            chain, F.when(chain.isNotNull(), F.struct(-F.col("transfers"), chain))
        ).alias("top_chain"),
    )


def compute_weekly_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for wallet cohorts, defined by the week of each wallet's first transfer."""
    sender_weeks = (
        get_wallet_transfers(activity)
        .select("sender", utc_week("block_timestamp").alias("week"))
        .distinct()
    )
    cohorts = sender_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("sender"))
    )
    active_counts = cohorts.groupBy("cohort_week", "week").agg(
        F.count("*").alias("active_wallets")
    )
    # Every wallet is active in its cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_wallets").over(Window.partitionBy("cohort_week"))
    return fill_dates(active_counts, ["cohort_week"], "week", step_days=7).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        "active_wallets",
        (F.col("active_wallets") / cohort_size).alias("retention"),
    )


def find_shared_receivers(activity: DataFrame, least_senders: int) -> DataFrame:
    """Find destination addresses with at least ``least_senders`` distinct senders, excluding self-transfers."""
    transfers = materialize_if_large(
        get_wallet_transfers(activity)
        .select(
            F.lower("destination_chain_receiver").alias("collector"),
            "sender",
            "block_timestamp",
            "usd",
        )
        .filter(F.col("collector") != F.col("sender"))
    )
    inflows = transfers.groupBy("collector").agg(
        F.count_distinct("sender").alias("senders"),
        F.count("*").alias("transfers"),
        total("usd").alias("volume_usd"),
    )
    peak_counts = count_peak_senders(transfers, DAY).withColumnRenamed(
        "peak_senders", "peak_senders_24h"
    )
    return inflows.filter(F.col("senders") >= least_senders).join(
        peak_counts, "collector"
    )


def sender_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each sending wallet's bridge history in one row."""
    return build_wallet_profiles(Sources(spark, source_dir).read("bridge_activity"))


def sender_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many wallets in each weekly cohort bridge again in each subsequent week."""
    return compute_weekly_retention(Sources(spark, source_dir).read("bridge_activity"))


def shared_receivers(
    spark: SparkSession, source_dir: str, *, least_senders: int = 3
) -> DataFrame:
    """Find destination addresses that receive funds from many distinct senders, a sign of wallet farms."""
    return find_shared_receivers(
        Sources(spark, source_dir).read("bridge_activity"), least_senders
    )
