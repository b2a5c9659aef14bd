"""Native coin, fungible token and NFT transfers on the home chain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import (
    ZERO_ADDRESS,
    is_word,
    word_to_address,
    word_to_digits,
)
from spanledger.functions.money import NATIVE_DECIMALS, to_token_units, to_cents
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.blocks import BLOCKS, TX_KEY
from spanledger.plans.chain.logs import EVENT_LOGS, LOG_KEY, with_block_time
from spanledger.plans.chain.parsed import CHAIN_LAYOUT
from spanledger.plans.chain.traces import CREATION_TYPES, TRACES
from spanledger.plans.prices.lookup import with_native_price, with_metadata_and_price
from spanledger.sources.catalog import Sources
from spanledger.sources.table import save_table

# The signature hash of Transfer(address,address,uint256), shared by ERC-20 and ERC-721.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"


def build_native_transfers(
    traces: DataFrame, blocks: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the successful calls that transfer the native coin, valued in USD.

    DELEGATECALL is excluded because it only inherits its caller's value and transfers nothing.
    """
    is_native_transfer = (
        F.col("trace_succeeded")
        & (F.col("value_raw") > 0)
        & F.col("call_type").isin("CALL", *CREATION_TYPES)
    )
    transfer_columns = ("from_address", "to_address", "value_raw")
    calls = materialize_if_large(
        traces.filter(is_native_transfer).select(
            *TX_KEY, "trace_address", *transfer_columns
        )
    )
    amount = to_token_units(F.col("value_raw"), NATIVE_DECIMALS)
    return with_native_price(with_block_time(calls, blocks), prices).select(
        *TX_KEY,
        "trace_address",
        "block_timestamp",
        *transfer_columns,
        amount.alias("amount"),
        to_cents(amount * F.col("price")).alias("amount_usd"),
    )


def _extract_transfer_events(
    logs: DataFrame, layout_filter: Column, value_expr: Column
) -> DataFrame:
    sender = F.col("topic_1")
    receiver = F.col("topic_2")
    is_transfer = (
        ~F.col("event_removed")
        & (F.col("topic_0") == TRANSFER_TOPIC)
        & is_word(sender)
        & is_word(receiver)
    )
    return logs.filter(is_transfer & layout_filter).select(
        *LOG_KEY,
        "block_timestamp",
        "tx_hash",
        "contract_address",
        word_to_address(sender).alias("from_address"),
        word_to_address(receiver).alias("to_address"),
        value_expr,
    )


def extract_fungible_transfers(logs: DataFrame) -> DataFrame:
    """Extract ERC-20 transfers, whose amount is in ``data``. ``raw_amount`` is a string to preserve all 256 bits."""
    data = F.col("data")
    has_erc20_layout = F.col("topic_3").isNull() & is_word(data)
    return _extract_transfer_events(
        logs, has_erc20_layout, word_to_digits(data).alias("raw_amount")
    )


def build_token_transfers(
    logs: DataFrame, contracts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich ``extract_fungible_transfers`` rows with token metadata and amounts in token units and USD."""
    transfers = materialize_if_large(extract_fungible_transfers(logs))
    amount = to_token_units(F.col("raw_amount"), F.col("contract_decimals"))
    return with_metadata_and_price(
        transfers.withColumn("token_address", F.col("contract_address")),
        contracts,
        prices,
    ).select(
        *transfers.columns,
        F.col("contract_symbol").alias("token_symbol"),
        F.col("contract_decimals").alias("token_decimals"),
        amount.alias("amount"),
        to_cents(amount * F.col("price")).alias("amount_usd"),
    )


def read_token_transfers(sources: Sources) -> DataFrame:
    """Return the enriched token transfers from all ingested responses."""
    return build_token_transfers(
        EVENT_LOGS.read(sources),
        sources.read("token_contracts"),
        sources.read("prices_hourly"),
    )


def extract_nft_transfers(logs: DataFrame) -> DataFrame:
    """Extract ERC-721 transfers, whose token ID is in the last topic."""
    token_id_topic = F.col("topic_3")
    transfers = _extract_transfer_events(
        logs, is_word(token_id_topic), word_to_digits(token_id_topic).alias("token_id")
    )
    return transfers.withColumn("is_mint", F.col("from_address") == ZERO_ADDRESS)


def core_native_transfers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``native_transfers`` table, including internal transfers made by contract calls."""
    sources = Sources(spark, source_dir)
    transfers = build_native_transfers(
        TRACES.read(sources), BLOCKS.read(sources), sources.read("prices_hourly")
    )
    return save_table(transfers, output_dir, "native_transfers", CHAIN_LAYOUT)


def core_token_transfers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``token_transfers`` table from event logs, with amounts in token units and USD."""
    return save_table(
        read_token_transfers(Sources(spark, source_dir)),
        output_dir,
        "token_transfers",
        CHAIN_LAYOUT,
    )


def nft_transfers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``nft_transfers`` table of NFT transfers and mints."""
    transfers = extract_nft_transfers(EVENT_LOGS.read(Sources(spark, source_dir)))
    return save_table(transfers, output_dir, "nft_transfers", CHAIN_LAYOUT)
