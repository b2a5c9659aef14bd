"""Detect missing, incomplete and orphaned blocks that must be requested from the node again."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.call_tree import has_call_tree
from spanledger.operators.cumulative import running_total
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.blocks import TX_KEY, parse_block_responses
from spanledger.plans.chain.transactions import parse_block_transactions, parse_receipts
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.rpc import parse_responses
from spanledger.sources.table import save_table
from spanledger.sources.workspace import checkpoint


def find_block_gaps(raw_blocks: DataFrame) -> DataFrame:
    """Return contiguous block ranges with no usable response, between the lowest and highest requested blocks.

    Missing block numbers are never enumerated, so gaps can be of any length. Instead, a running count ranks the
    present blocks: gap n lies between ranks n and n + 1 and contains the failed blocks with a running count of n.
    """
    requested_blocks = (
        parse_block_responses(raw_blocks)
        .groupBy("block_number")
        .agg(F.max("usable").alias("present"))
    )
    ranked_blocks = running_total(
        requested_blocks, [], "block_number", F.col("present").cast("int")
    )
    block_number = F.col("block_number")
    rank = F.col("running")
    is_present = F.col("amount") == 1
    gap_ids = F.when(is_present, F.array(rank - 1, rank)).otherwise(F.array(rank))
    precedes_gap = is_present & (F.col("gap") == rank)
    follows_gap = is_present & (F.col("gap") < rank)
    # Leading and trailing gaps are bounded by their outermost failed blocks.
    gaps = (
        ranked_blocks.withColumn("gap", F.explode(gap_ids))
        .groupBy("gap")
        .agg(
            F.min(
                F.when(precedes_gap, F.try_add(block_number, F.lit(1))).when(
                    ~is_present, block_number
                )
            ).alias("gap_start"),
            F.max(
                F.when(follows_gap, F.try_subtract(block_number, F.lit(1))).when(
                    ~is_present, block_number
                )
            ).alias("gap_end"),
            F.count_if(~is_present).alias("failed_blocks"),
        )
    )
    gap_length = F.col("gap_end") - F.col("gap_start") + 1
    return gaps.filter(gap_length > 0).select(
        "gap_start", "gap_end", gap_length.alias("missing_blocks"), "failed_blocks"
    )


def check_transaction_traces(raw_traces: DataFrame) -> DataFrame:
    """Flag whether each requested transaction has at least one usable trace response.

    Spark's JSON parser runs first. It also rejects deeply nested call trees, so only the responses it rejects are
    retried in Python.
    """
    rejected_data = F.when(~F.col("usable"), F.col("data")).alias("data")
    responses = parse_responses(raw_traces, "type string")
    trace_status = materialize_if_large(
        responses.select(*TX_KEY, F.col("usable").alias("traced"), rejected_data)
    )
    fallback_status = trace_status.filter("NOT traced").withColumn(
        "traced", has_call_tree("data")
    )
    return (
        trace_status.filter("traced")
        .union(fallback_status)
        .groupBy(*TX_KEY)
        .agg(F.max("traced").alias("traced"))
    )


def find_incomplete_blocks(
    raw_blocks: DataFrame, raw_receipts: DataFrame, raw_traces: DataFrame
) -> DataFrame:
    """Return successfully fetched blocks whose receipts or traces do not match their transaction list."""
    block_transactions = parse_block_transactions(raw_blocks).select(
        *TX_KEY, "tx_hash", F.lit(True).alias("in_block")
    )
    receipts = parse_receipts(raw_receipts).select(
        *TX_KEY, F.struct("tx_hash").alias("receipt")
    )
    joined_transactions = block_transactions.join(
        check_transaction_traces(raw_traces), list(TX_KEY), "left"
    ).join(receipts, list(TX_KEY), "full")

    is_in_block = F.col("in_block") & F.col("tx_position").isNotNull()
    has_receipt = F.col("receipt").isNotNull()
    same_hash = (F.col("receipt.tx_hash") == F.col("tx_hash")).eqNullSafe(True)
    failure_conditions = {
        "missing_receipts": is_in_block & ~has_receipt,
        "missing_traces": is_in_block & ~F.col("traced").eqNullSafe(True),
        "mismatched_receipts": is_in_block & has_receipt & ~same_hash,
        "extra_receipts": F.col("in_block").isNull(),
    }
    failure_counts = joined_transactions.groupBy("block_number").agg(
        F.max("in_block").alias("answered"),
        F.count_if(is_in_block).cast("int").alias("tx_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    return failure_counts.filter(
        F.col("answered") & (reduce(add, map(F.col, failure_conditions)) > 0)
    ).drop("answered")


def check_block_confirmations(raw_blocks: DataFrame) -> DataFrame:
    """Compare each block's hash with the next block's parent hash."""
    usable_timestamp = F.when(F.col("usable"), F.col("_inserted_timestamp"))
    latest_hashes = F.max_by(F.struct("block_hash", "parent_hash"), usable_timestamp)
    responses_by_block = parse_block_responses(raw_blocks).groupBy("block_number")
    block_hashes = checkpoint(
        responses_by_block.agg(
            latest_hashes.alias("answer"),
            F.count_distinct("block_hash").alias("versions"),
        )
        .filter(F.col("answer").isNotNull())
        .select("block_number", "answer.*", "versions")
    )
    successors = block_hashes.select(
        F.try_subtract("block_number", F.lit(1)).alias("block_number"),
        F.col("parent_hash").alias("next_parent_hash"),
    )
    hashes_match = F.col("block_hash") == F.col("next_parent_hash")
    status = (
        F.when(hashes_match, "confirmed")
        .when(~hashes_match, "forked")
        .otherwise("unconfirmed")
    )
    joined_blocks = block_hashes.join(successors, "block_number", "left")
    return joined_blocks.select(
        "block_number",
        "block_hash",
        "next_parent_hash",
        status.alias("status"),
        "versions",
    )


def block_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report block ranges missing from the landing zone, with the number of blocks that failed to fetch in each."""
    return find_block_gaps(Sources(spark, source_dir).read("raw_blocks"))


def block_completeness(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``blocks_to_request``: blocks whose receipts or traces are missing or from another fork."""
    read = Sources(spark, source_dir).read
    incomplete_blocks = find_incomplete_blocks(
        read("raw_blocks"), read("raw_receipts"), read("raw_traces")
    )
    return save_table(
        incomplete_blocks,
        output_dir,
        "blocks_to_request",
        Layout(sort_by=("block_number",)),
    )


def block_reorg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each block against its successor to detect blocks orphaned by a reorg."""
    return check_block_confirmations(Sources(spark, source_dir).read("raw_blocks"))
