"""The transactions table and hourly chain activity metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import (
    hex_to_decimal,
    hex_to_integer,
    hex_to_timestamp,
)
from spanledger.functions.money import NATIVE_DECIMALS, to_token_units, total
from spanledger.functions.time import utc_hour
from spanledger.plans.chain.blocks import TX_KEY
from spanledger.plans.chain.parsed import ParsedTable
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.rpc import (
    get_latest_usable_responses,
    parse_responses,
    parse_result_list,
)
from spanledger.sources.table import save_table

_TRANSACTION_FIELDS = (
    "hash string, `from` string, `to` string, value string, input string"
)
_RECEIPT_FIELDS = (
    "transactionHash string, status string, gasUsed string, effectiveGasPrice string"
)

# The "0x" prefix plus the 4-byte function selector in hex.
_SELECTOR_LENGTH = 10


def parse_block_transactions(raw_blocks: DataFrame) -> DataFrame:
    """Return one row per transaction in each block. An empty block yields one row with a null ``tx_position``."""
    tx_array = F.transform(
        parse_result_list("transactions", _TRANSACTION_FIELDS),
        lambda tx: tx.withField("input", F.substring(tx["input"], 1, _SELECTOR_LENGTH)),
    )
    responses = parse_responses(
        raw_blocks,
        f"timestamp string, transactions array<struct<{_TRANSACTION_FIELDS}>>",
    )
    parsed_blocks = responses.withColumns(
        {
            "block_timestamp": hex_to_timestamp(F.col("result.timestamp")),
            "listed": tx_array,
        }
    )
    block_txs = get_latest_usable_responses(parsed_blocks, ["block_number"]).select(
        "block_number",
        "block_timestamp",
        F.posexplode_outer("listed").alias("tx_position", "tx"),
    )
    return block_txs.select(
        *TX_KEY,
        "block_timestamp",
        F.lower("tx.hash").alias("tx_hash"),
        F.lower("tx.from").alias("from_address"),
        F.lower("tx.to").alias("to_address"),
        F.col("tx.input").alias("origin_function_signature"),
        hex_to_decimal(F.col("tx.value")).alias("value_raw"),
    )


def parse_receipts(raw_receipts: DataFrame) -> DataFrame:
    """Parse the hash, status and fee from the latest usable receipt for each block and transaction position."""
    result = F.col("result")
    status = hex_to_integer(result["status"])
    gas_used = hex_to_integer(result["gasUsed"])
    gas_price = hex_to_decimal(result["effectiveGasPrice"]).cast("double")
    return get_latest_usable_responses(
        parse_responses(raw_receipts, _RECEIPT_FIELDS), TX_KEY
    ).select(
        *TX_KEY,
        F.lower(result["transactionHash"]).alias("tx_hash"),
        F.when(status <= 1, status == 1).alias("tx_succeeded"),
        gas_used.alias("gas_used"),
        to_token_units(gas_used * gas_price, NATIVE_DECIMALS).alias("tx_fee"),
    )


def parse_transactions_with_receipts(
    raw_blocks: DataFrame, raw_receipts: DataFrame
) -> DataFrame:
    """Left join ``parse_block_transactions`` to receipts, ignoring receipts whose hash differs after a reorg."""
    receipts = parse_receipts(raw_receipts)
    receipt_columns = ("tx_succeeded", "gas_used", "tx_fee")
    # Leave the hash out of the join key to reuse the shuffle from receipt deduplication.
    joined = parse_block_transactions(raw_blocks).join(
        receipts.withColumnRenamed("tx_hash", "receipt_hash"), list(TX_KEY), "left"
    )
    hash_matches = F.col("receipt_hash") == F.col("tx_hash")
    return joined.withColumns(
        {name: F.when(hash_matches, F.col(name)) for name in receipt_columns}
    ).drop("receipt_hash")


def transactions(raw_blocks: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Return one row per transaction. Status and fee are null if the receipt is missing."""
    return parse_transactions_with_receipts(raw_blocks, raw_receipts).filter(
        F.col("tx_position").isNotNull()
    )


TRANSACTIONS = ParsedTable("transactions", ("raw_blocks", "raw_receipts"), transactions)


def compute_hourly_metrics(block_txs: DataFrame) -> DataFrame:
    """Aggregate ``parse_transactions_with_receipts`` rows by UTC hour, excluding blocks without a timestamp."""
    is_first_in_block = F.zeroifnull("tx_position") == 0
    by_hour = block_txs.filter(F.col("block_timestamp").isNotNull()).groupBy(
        utc_hour("block_timestamp").alias("hour")
    )
    return by_hour.agg(
        F.count_if(is_first_in_block).alias("block_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.count("tx_position").alias("tx_count"),
        F.count_if("tx_succeeded").alias("tx_success_count"),
        F.count_if(~F.col("tx_succeeded")).alias("tx_failed_count"),
        F.count_distinct("from_address").alias("unique_from"),
        F.count_distinct("to_address").alias("unique_to"),
        total("tx_fee").alias("total_fees"),
    )


def core_transactions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``transactions`` table from raw blocks, with statuses and fees from the receipts."""
    return TRANSACTIONS.build(Sources(spark, source_dir), output_dir)


def core_metrics_hourly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``metrics_hourly`` table: block, transaction, status and distinct address counts, plus total fees."""
    read = Sources(spark, source_dir).read
    metrics = compute_hourly_metrics(
        parse_transactions_with_receipts(read("raw_blocks"), read("raw_receipts"))
    )
    return save_table(metrics, output_dir, "metrics_hourly", Layout(sort_by=("hour",)))
