"""Full and incremental loads of the ``blocks`` table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import hex_to_integer, hex_to_timestamp
from spanledger.operators.bounds import get_column_max
from spanledger.operators.upsert import merge
from spanledger.plans.chain.parsed import CHAIN_LAYOUT, ParsedTable
from spanledger.sources.catalog import Sources
from spanledger.sources.rpc import (
    get_latest_usable_responses,
    parse_responses,
    parse_result_list,
)
from spanledger.sources.table import Table, open_table

# Identifies a transaction, along with its receipt and call tree.
TX_KEY = ("block_number", "tx_position")

_HEADER_FIELDS = """
    hash string, parentHash string, timestamp string, miner string, gasUsed string, gasLimit string,
    transactions array<struct<transactionIndex string>>"""


def parse_block_responses(
    raw_blocks: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Parse each raw response into block header fields and a ``usable`` flag, retaining ``passthrough_columns``."""
    result = F.col("result")
    return parse_responses(raw_blocks, _HEADER_FIELDS).select(
        "block_number",
        hex_to_timestamp(result["timestamp"]).alias("block_timestamp"),
        F.lower(result["hash"]).alias("block_hash"),
        F.lower(result["parentHash"]).alias("parent_hash"),
        F.lower(result["miner"]).alias("miner"),
        hex_to_integer(result["gasUsed"]).alias("gas_used"),
        hex_to_integer(result["gasLimit"]).alias("gas_limit"),
        F.zeroifnull(
            F.array_size(parse_result_list("transactions", "transactionIndex string"))
        ).alias("tx_count"),
        "_inserted_timestamp",
        "usable",
        *passthrough_columns,
    )


def blocks(raw_blocks: DataFrame) -> DataFrame:
    """Return one row per block, parsed from its latest usable response."""
    return get_latest_usable_responses(
        parse_block_responses(raw_blocks), ["block_number"]
    )


BLOCKS = ParsedTable("blocks", ("raw_blocks",), blocks)


def refresh_blocks(table: Table, raw_blocks: DataFrame) -> None:
    """Upsert blocks ingested after the table's high watermark. ``written_by_run`` records the refresh number."""
    if table.exists:
        watermark = get_column_max(table.read(), "_inserted_timestamp")
        raw_blocks = raw_blocks.filter(
            watermark.isNull() | (F.col("_inserted_timestamp") > watermark)
        )
    merge(
        table,
        blocks(raw_blocks).withColumn("written_by_run", F.lit(table.version + 1)),
        ["block_number"],
    )


def core_blocks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate raw block responses into the ``blocks`` table."""
    return BLOCKS.build(Sources(spark, source_dir), output_dir)


def core_blocks_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_run_before: datetime = datetime(2023, 10, 30, tzinfo=UTC),
) -> DataFrame:
    """Incrementally update the ``blocks`` table, parsing only responses ingested since the last run.

    If the table does not exist, an initial load first builds it from responses ingested before ``first_run_before``.
    """
    raw_blocks = Sources(spark, source_dir).read("raw_blocks")
    table = open_table(spark, output_dir, "blocks", CHAIN_LAYOUT)
    if not table.exists:
        refresh_blocks(
            table, raw_blocks.filter(F.col("_inserted_timestamp") < first_run_before)
        )
    refresh_blocks(table, raw_blocks)
    output_columns = (
        "block_number",
        "block_timestamp",
        "block_hash",
        "tx_count",
        "_inserted_timestamp",
        "written_by_run",
    )
    return table.read().select(*output_columns)
