"""Wallet scoring based on the frequency and diversity of recent on-chain activity."""

from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import is_address
from spanledger.functions.time import DAY
from spanledger.plans.chain.logs import event_logs
from spanledger.plans.chain.transactions import parse_block_transactions
from spanledger.plans.decoding.events import NFT_TRANSFER, TOKEN_TRANSFER
from spanledger.plans.decoding.exchange import SWAP
from spanledger.plans.wallets.history import get_wallet_transfers
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources

SCORE_AREAS = ("transaction", "token", "nft", "trade", "bridge")

# Each area scores one point for any activity, plus one point for each threshold it meets.
ACTION_COUNT_THRESHOLD = 5
DISTINCT_SUBJECT_THRESHOLD = 3


def build_wallet_actions(
    transactions_df: DataFrame, logs_df: DataFrame, bridge_activity_df: DataFrame
) -> DataFrame:
    """Return one row per scored action, with ``wallet``, ``area``, ``subject`` and ``block_timestamp``.

    The actions and their subjects are: transactions sent (recipient), tokens sent (token contract), NFTs
    received (collection), swaps (pool) and bridge transfers (destination chain). Incoming token transfers
    are excluded because they can be unsolicited.
    """

    def build_action(wallet: Column, area: str, subject_col: str) -> Column:
        return F.struct(
            wallet.alias("wallet"),
            F.lit(area).alias("area"),
            F.col(subject_col).alias("subject"),
        )

    log_action = (
        F.when(
            TOKEN_TRANSFER.emitted(),
            build_action(TOKEN_TRANSFER.address("from"), "token", "contract_address"),
        )
        .when(
            NFT_TRANSFER.emitted(),
            build_action(NFT_TRANSFER.address("to"), "nft", "contract_address"),
        )
        .when(
            SWAP.emitted(),
            build_action(SWAP.address("trader"), "trade", "contract_address"),
        )
    )
    action_sources = (
        (
            transactions_df,
            build_action(F.col("from_address"), "transaction", "to_address"),
        ),
        (logs_df, log_action),
        (
            get_wallet_transfers(bridge_activity_df),
            build_action(F.col("sender"), "bridge", "destination_chain"),
        ),
    )
    return reduce(
        DataFrame.union,
        (
            df.select(F.inline(F.array(action)), "block_timestamp")
            for df, action in action_sources
        ),
    )


def compute_wallet_scores(
    actions_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute each wallet's points per area (up to three) and total score for actions in ``[start, end)``.

    Only addresses that signed a transaction or bridged in that period count as wallets, since pools also send tokens.
    """
    timestamp = F.col("block_timestamp")
    points = F.col("points")
    is_frequent = F.count("*") >= ACTION_COUNT_THRESHOLD
    is_diverse = F.count_distinct("subject") >= DISTINCT_SUBJECT_THRESHOLD
    area_scores_df = (
        actions_df.filter((timestamp >= start) & (timestamp < end))
        .groupBy("wallet", "area")
        .agg(
            F.count("*").alias("actions"),
            F.max(timestamp).alias("last_active"),
            (1 + is_frequent.cast("int") + is_diverse.cast("int")).alias("points"),
        )
    )
    points_by_area = {
        f"{area}_points": F.max(F.when(F.col("area") == area, points).otherwise(0))
        for area in SCORE_AREAS
    }
    wallet_scores_df = area_scores_df.groupBy("wallet").agg(
        F.sum("actions").alias("actions"),
        F.max("last_active").alias("last_active"),
        *(area_points.alias(name) for name, area_points in points_by_area.items()),
        reduce(add, points_by_area.values()).alias("score"),
    )
    return wallet_scores_df.filter(
        is_address(F.col("wallet"))
        & (F.col("transaction_points") + F.col("bridge_points") > 0)
    )


def wallet_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    period: timedelta = 120 * DAY,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Assign a score from 1 to 15 to every wallet active in the ``period`` before the run time."""
    read = Sources(spark, source_dir).read
    start = settings.run_time - period
    # An RPC response cannot be ingested before its block is produced, so older responses need not be parsed.
    is_recently_loaded = F.col("_inserted_timestamp") >= start - DAY
    raw_blocks_df = read("raw_blocks").filter(is_recently_loaded)
    raw_receipts_df = read("raw_receipts").filter(is_recently_loaded)
    logs_df = event_logs(raw_receipts_df, raw_blocks_df)
    return compute_wallet_scores(
        build_wallet_actions(
            parse_block_transactions(raw_blocks_df), logs_df, read("bridge_activity")
        ),
        start,
        settings.run_time,
    )
