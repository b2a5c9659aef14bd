"""Build the home chain's ``contracts`` table and find contracts with missing token metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import is_address
from spanledger.operators.ranking import first_per_key
from spanledger.plans.chain.blocks import TX_KEY
from spanledger.plans.chain.logs import read_logs_without_timestamps
from spanledger.plans.chain.traces import CREATION_TYPES, TRACES
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.table import save_table

ADDRESS_LAYOUT = Layout(sort_by=("address",))


def _select_token_metadata(token_contracts: DataFrame) -> DataFrame:
    address = F.col("contract_address").alias("address")
    return token_contracts.select(
        address, "token_name", "token_symbol", "token_decimals"
    )


def extract_contract_creations(traces: DataFrame) -> DataFrame:
    """Return the block, transaction position and creator of the first successful creation at each address."""
    is_creation = (
        F.col("trace_succeeded")
        & F.col("call_type").isin(*CREATION_TYPES)
        & F.col("to_address").isNotNull()
    )
    return first_per_key(
        traces.filter(is_creation), ["to_address"], [*TX_KEY, "trace_index"]
    ).select(
        F.col("to_address").alias("address"),
        F.col("block_number").alias("created_block"),
        F.col("tx_position").alias("created_tx_position"),
        F.col("from_address").alias("creator_address"),
    )


def build_contracts(traces: DataFrame, token_contracts: DataFrame) -> DataFrame:
    """Return one row per address that has a creation trace or token metadata."""
    return extract_contract_creations(traces).join(
        _select_token_metadata(token_contracts), "address", "full"
    )


def find_tokens_missing_metadata(
    logs: DataFrame, bridge_activity: DataFrame, token_contracts: DataFrame
) -> DataFrame:
    """Return referenced addresses whose metadata is "unknown" or "incomplete", with their usage counts."""
    log_addresses = logs.select(
        F.col("contract_address").alias("address"),
        "block_number",
        F.lit(True).alias("is_log"),
    )
    bridged_tokens = bridge_activity.select(
        F.lower("token_address"), "block_number", F.lit(False)
    )
    usage = (
        log_addresses.union(bridged_tokens)
        .filter(is_address(F.col("address")))
        .groupBy("address")
        .agg(
            F.count_if("is_log").alias("log_count"),
            F.count_if(~F.col("is_log")).alias("bridge_rows"),
            F.max("block_number").alias("latest_block"),
        )
    )
    is_complete = (
        F.col("token_symbol").isNotNull() & F.col("token_decimals").isNotNull()
    )
    metadata_status = _select_token_metadata(token_contracts).select(
        "address", is_complete.alias("is_complete")
    )
    reason = F.when(F.col("is_complete").isNull(), "unknown").when(
        ~F.col("is_complete"), "incomplete"
    )
    missing_metadata = usage.join(metadata_status, "address", "left").filter(
        reason.isNotNull()
    )
    return missing_metadata.select(
        "address", reason.alias("reason"), "log_count", "bridge_rows", "latest_block"
    )


def core_contracts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``contracts`` table from every contract that has a creation trace or token metadata."""
    sources = Sources(spark, source_dir)
    contracts = build_contracts(TRACES.read(sources), sources.read("token_contracts"))
    return save_table(contracts, output_dir, "contracts", ADDRESS_LAYOUT)


def token_read_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the contracts whose token metadata still has to be read from the chain."""
    sources = Sources(spark, source_dir)
    return find_tokens_missing_metadata(
        read_logs_without_timestamps(sources),
        sources.read("bridge_activity"),
        sources.read("token_contracts"),
    )
