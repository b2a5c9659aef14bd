"""Build the ``event_logs`` table from transaction receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import hex_to_integer
from spanledger.operators.joins import join_lookup
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.blocks import TX_KEY, blocks
from spanledger.plans.chain.parsed import ParsedTable
from spanledger.sources.catalog import Sources
from spanledger.sources.rpc import (
    get_latest_usable_responses,
    parse_responses,
    parse_result_list,
)

LOG_KEY = (*TX_KEY, "log_position")
TOPICS = ("topic_0", "topic_1", "topic_2", "topic_3")

_LOG_FIELDS = "logIndex string, address string, topics array<string>, data string, removed boolean"


def parse_receipt_logs(raw_receipts: DataFrame) -> DataFrame:
    """Explode each transaction's latest usable receipt into one row per log, lowercased and without timestamps."""
    responses = parse_responses(
        raw_receipts, f"transactionHash string, logs array<struct<{_LOG_FIELDS}>>"
    )
    receipts = responses.withColumns(
        {
            "tx_hash": F.lower("result.transactionHash"),
            "logs": parse_result_list("logs", _LOG_FIELDS),
        }
    )
    logs = get_latest_usable_responses(receipts, TX_KEY).select(
        *TX_KEY, "tx_hash", F.posexplode("logs").alias("log_position", "log")
    )
    return logs.select(
        *LOG_KEY,
        "tx_hash",
        hex_to_integer(F.col("log.logIndex"), "int").alias("event_index"),
        F.lower("log.address").alias("contract_address"),
        *(
            F.lower(F.get("log.topics", index)).alias(name)
            for index, name in enumerate(TOPICS)
        ),
        F.lower("log.data").alias("data"),
        F.coalesce("log.removed", F.lit(False)).alias("event_removed"),
    )


def with_block_time(
    df: DataFrame, blocks_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``block_timestamp``, which is null for unmatched blocks. See ``join_lookup`` for ``like``."""
    block_timestamps = materialize_if_large(
        blocks_df.select("block_number", "block_timestamp")
    )
    return join_lookup(df, block_timestamps, ["block_number"], like=like)


def event_logs(raw_receipts: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Return one row per event log with its block timestamp, including logs the node marks as removed."""
    logs = parse_receipt_logs(raw_receipts)
    non_key_columns = [name for name in logs.columns if name not in LOG_KEY]
    return with_block_time(logs, blocks(raw_blocks), like=raw_receipts).select(
        *LOG_KEY, "block_timestamp", *non_key_columns
    )


EVENT_LOGS = ParsedTable("event_logs", ("raw_receipts", "raw_blocks"), event_logs)


def read_logs_without_timestamps(sources: Sources) -> DataFrame:
    """Read event logs without parsing blocks, for jobs that do not need block timestamps."""
    return (
        EVENT_LOGS.read(sources)
        if sources.written(EVENT_LOGS.name)
        else parse_receipt_logs(sources.read("raw_receipts"))
    )


def core_event_logs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the raw receipts into the ``event_logs`` table."""
    return EVENT_LOGS.build(Sources(spark, source_dir), output_dir)
