"""Build the partner exchange's trade, liquidation, account and market tables from its contract events.

Amounts are in each token's smallest unit, stored as exact decimal strings in event tables and doubles in aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import word_to_digits
from spanledger.functions.time import utc_date
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import latest_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.blocks import TX_KEY
from spanledger.plans.chain.logs import (
    EVENT_LOGS,
    LOG_KEY,
    TOPICS,
    read_logs_without_timestamps,
)
from spanledger.plans.chain.parsed import CHAIN_LAYOUT
from spanledger.plans.decoding.events import TOKEN_TRANSFER, Event
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.table import save_table
from spanledger.sources.workspace import resolve_output_dir, scratch_folder

PARTNER = "tidewharf"

# The partner's clearing house denominates all debt in this token.
DEBT_TOKEN = "0x377f7dce5024fabb09624964ad3baa94eef4fa98"

# Emitted by the exchange's pools for each trade.
SWAP = Event(
    "Swap(address indexed trader, uint256 amountIn, uint256 amountOut)",
    topic="0x5206b3bbb771ed3978303bf30727d8a0ea0db4acd49772db1fdc0b6b3888d46e",
)

# Emitted by the clearing house when an account's collateral is seized to repay its debt.
LIQUIDATION = Event(
    "Liquidation(address indexed liquidator, address indexed account, address token, uint256 seized, uint256 repaid)",
    topic="0x7e932c7527e380bba643919e0aaaae1dd69d52983ef27ecc1adfe142a0138e48",
)

_LOG_CONTEXT_COLUMNS = (*LOG_KEY, "block_timestamp", "tx_hash")


def get_listed_contracts(listings: DataFrame, exchange: str, role: str) -> DataFrame:
    """Return the exchange's contracts with the given role, deduplicated by address using the minimum name.

    The result serves as an allowlist, since any contract can emit the same events.
    """
    contracts = listings.filter(
        (F.col("exchange") == exchange) & (F.col("role") == role)
    ).dropna(subset="contract_address")
    by_address = contracts.groupBy(
        F.lower("contract_address").alias("contract_address")
    )
    return materialize_if_large(
        by_address.agg(F.min("contract_name").alias("contract_name"))
    )


def decode_trades(log_table: DataFrame, pools: DataFrame) -> DataFrame:
    """Return one row per swap in ``pools``, with the tokens and amounts the trader paid and received.

    Swap events carry no token addresses. Each token is inferred from the last preceding transfer in the same
    transaction that moved the exact amount into or out of the pool, and is null if none matches. ``is_settled``
    is true when both tokens are found. Matching uses a window over transfers and swaps to avoid a pairwise join.
    """

    def build_legs(
        recipient: Column, amount_in: Column, sender: Column, amount_out: Column
    ) -> Column:
        return F.array(
            F.struct(
                F.lit(True).alias("is_in"),
                recipient.alias("pool"),
                amount_in.alias("amount"),
            ),
            F.struct(
                F.lit(False).alias("is_in"),
                sender.alias("pool"),
                amount_out.alias("amount"),
            ),
        )

    contract = F.col("contract_address")
    value = TOKEN_TRANSFER.word("value")
    is_swap = F.col("topic_0") == SWAP.topic
    swap_legs = build_legs(
        contract, SWAP.word("amountIn"), contract, SWAP.word("amountOut")
    )
    transfer_legs = build_legs(
        TOKEN_TRANSFER.address("to"), value, TOKEN_TRANSFER.address("from"), value
    )
    events = materialize_if_large(
        log_table.filter(SWAP.emitted() | TOKEN_TRANSFER.emitted())
    )
    all_legs = events.select(
        *_LOG_CONTEXT_COLUMNS,
        F.when(is_swap, SWAP.address("trader")).alias("trader"),
        F.when(~is_swap, contract).alias("token"),
        F.inline(F.when(is_swap, swap_legs).otherwise(transfer_legs)),
    )
    pool_legs = join_lookup(
        all_legs, pools.select(contract.alias("pool")), ["pool"], "left_semi"
    )
    leg_window = Window.partitionBy(*TX_KEY, "is_in", "pool", "amount").orderBy(
        "log_position"
    )
    # Repartition by transaction so the window and the aggregation share one shuffle.
    matched = pool_legs.repartition(*TX_KEY).withColumn(
        "token", F.last("token", ignorenulls=True).over(leg_window)
    )
    by_swap = matched.dropna(subset="trader").groupBy(
        *_LOG_CONTEXT_COLUMNS, F.col("pool").alias("pool_address"), "trader"
    )

    def pivot_leg(column: str, is_in: bool) -> Column:
        return F.max(F.when(F.col("is_in") == is_in, F.col(column))).alias(
            f"{column}_{'in' if is_in else 'out'}"
        )

    pivoted = by_swap.agg(
        *(
            pivot_leg(column, is_in)
            for is_in in (True, False)
            for column in ("token", "amount")
        )
    )
    trades = pivoted.withColumns(
        {name: word_to_digits(F.col(name)) for name in ("amount_in", "amount_out")}
    )
    return trades.withColumn(
        "is_settled", F.col("token_in").isNotNull() & F.col("token_out").isNotNull()
    )


def decode_liquidations(raw_logs: DataFrame, clearing_houses: DataFrame) -> DataFrame:
    """Return one row per liquidation by a listed clearing house, with its account, liquidator, debt and collateral.

    ``raw_logs`` comes from the exchange's own subscription and is deduplicated to the latest record per log.
    """
    topics = {
        name: F.lower(F.get("topics", index)) for index, name in enumerate(TOPICS)
    }
    lowercased = {
        name: F.lower(name) for name in ("tx_hash", "contract_address", "data")
    }
    latest_logs = latest_per_key(raw_logs, "block_number", "event_index").fillna(
        {"event_removed": False}
    )
    logs = materialize_if_large(
        latest_logs.withColumns(topics | lowercased).filter(LIQUIDATION.emitted())
    )
    return join_lookup(logs, clearing_houses, ["contract_address"], "left_semi").select(
        "block_number",
        "event_index",
        "block_timestamp",
        "tx_hash",
        F.col("contract_address").alias("clearing_house"),
        LIQUIDATION.address("account").alias("account"),
        LIQUIDATION.address("liquidator").alias("liquidator"),
        F.lit(DEBT_TOKEN).alias("debt_token"),
        word_to_digits(LIQUIDATION.word("repaid")).alias("debt_repaid"),
        LIQUIDATION.address("token").alias("collateral_token"),
        word_to_digits(LIQUIDATION.word("seized")).alias("collateral_seized"),
    )


def build_products(
    trades: DataFrame, pools: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Aggregate settled trades by pool and token pair. A pool with no settled trades gets one row with null tokens."""
    pair = F.least("token_in", "token_out").alias("token_a"), F.greatest(
        "token_in", "token_out"
    ).alias("token_b")
    by_pair = trades.filter("is_settled").groupBy("pool_address", *pair)
    metrics = {
        "trades": F.count("*"),
        "first_block": F.min("block_number"),
        "last_block": F.max("block_number"),
    }
    stats = by_pair.agg(*(metric.alias(name) for name, metric in metrics.items()))
    products = enriched = materialize_if_large(
        pools.toDF("pool_address", "pool_name").join(stats, "pool_address", "left")
    )
    metadata = contracts.select("contract_address", "token_symbol", "token_decimals")
    for side in "ab":
        token_lookup = metadata.toDF(
            f"token_{side}", f"symbol_{side}", f"decimals_{side}"
        )
        enriched = join_lookup(enriched, token_lookup, [f"token_{side}"], like=products)
    token_cols = ("symbol_a", "decimals_a", "symbol_b", "decimals_b")
    return enriched.fillna({"trades": 0}).select(
        "pool_address", "token_a", "token_b", "pool_name", *token_cols, *metrics
    )


def summarize_accounts(trades: DataFrame, liquidations: DataFrame) -> DataFrame:
    """Aggregate trade and liquidation activity by account."""
    trade_events = trades.select(
        F.col("trader").alias("account"), "block_timestamp", "pool_address"
    )
    events = trade_events.unionByName(
        liquidations.select("account", "block_timestamp"), allowMissingColumns=True
    )
    return events.groupBy("account").agg(
        F.count("pool_address").alias("trades"),
        F.count_if(F.col("pool_address").isNull()).alias("liquidations"),
        F.count_distinct("pool_address").alias("pools"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )


def summarize_markets(trades: DataFrame) -> DataFrame:
    """Compute daily OHLCV and activity counts per token pair, across all pools and both trade directions.

    The token with the lower address is the base, and prices are in quote units per base unit.
    Trades with a null token or timestamp are excluded.
    """
    sells_base = F.col("token_in") <= F.col("token_out")
    paid = F.col("amount_in").cast("double")
    received = F.col("amount_out").cast("double")
    base = F.when(sells_base, paid).otherwise(received)
    quote = F.when(sells_base, received).otherwise(paid)
    price = F.try_divide(quote, base)
    chain_order = F.when(price.isNotNull(), F.struct(*LOG_KEY))
    by_day_and_pair = trades.dropna(
        subset=["token_in", "token_out", "block_timestamp"]
    ).groupBy(
        utc_date("block_timestamp").alias("day"),
        F.least("token_in", "token_out").alias("base_token"),
        F.greatest("token_in", "token_out").alias("quote_token"),
    )
    return by_day_and_pair.agg(
        F.count("*").alias("trades"),
        F.count_distinct("trader").alias("traders"),
        F.sum(base).alias("base_volume"),
        F.sum(quote).alias("quote_volume"),
        F.min_by(price, chain_order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, chain_order).alias("close"),
    )


def exchange_trade_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    exchange: str = PARTNER,
) -> DataFrame:
    """Build the partner exchange's four tables and return its trades.

    Writes ``exchange_trades``, ``exchange_liquidations``, ``exchange_accounts`` and ``exchange_markets``.
    """
    sources = Sources(spark, source_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    listings = sources.read("exchange_contracts")
    with scratch_folder(spark):
        trades = decode_trades(
            EVENT_LOGS.read(sources), get_listed_contracts(listings, exchange, "pool")
        )
        trade_table = save_table(trades, output_dir, "exchange_trades", CHAIN_LAYOUT)
        liquidations = decode_liquidations(
            sources.read("liquidation_logs"),
            get_listed_contracts(listings, exchange, "clearinghouse"),
        )
        liquidation_table = save_table(
            liquidations, output_dir, "exchange_liquidations", CHAIN_LAYOUT
        )
    save_table(
        summarize_accounts(trade_table, liquidation_table),
        output_dir,
        "exchange_accounts",
        Layout(sort_by=("account",)),
    )
    save_table(
        summarize_markets(trade_table),
        output_dir,
        "exchange_markets",
        Layout(sort_by=("base_token", "quote_token", "day")),
    )
    return trade_table


def exchange_products(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    exchange: str = PARTNER,
) -> DataFrame:
    """Build the ``exchange_products`` table, which lists the partner's pools and the token pairs traded in each."""
    sources = Sources(spark, source_dir)
    with scratch_folder(spark):
        pools = get_listed_contracts(
            sources.read("exchange_contracts"), exchange, "pool"
        )
        logs = read_logs_without_timestamps(sources).withColumn(
            "block_timestamp", F.lit(None).cast("timestamp")
        )
        products = build_products(
            decode_trades(logs, pools), pools, sources.read("token_contracts")
        )
        return save_table(
            products, output_dir, "exchange_products", Layout(sort_by=("pool_address",))
        )
