"""Streaming ingestion of the node's block responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.operators.upsert import insert_if_absent
from spanledger.plans.chain.blocks import parse_block_responses
from spanledger.plans.chain.parsed import CHAIN_LAYOUT
from spanledger.sources.catalog import Sources
from spanledger.sources.table import Table, open_table
from spanledger.sources.workspace import resolve_output_dir, stage
from spanledger.streaming.runner import (
    REPLAY_SETTINGS,
    Inbox,
    StreamSettings,
    foreach_batch,
    run_stream,
)

_ATTEMPT_KEY = ("block_number", "_inserted_timestamp")
_HEADER_COLUMNS = ("block_hash", "block_timestamp", "tx_count")


def compute_block_status(attempts: DataFrame) -> DataFrame:
    """Return each block's distinct and failed attempt counts, with the header from its latest valid response."""
    loaded_at = F.col("_inserted_timestamp")
    is_usable = F.col("usable")
    by_block = attempts.distinct().groupBy("block_number")
    block_stats = by_block.agg(
        F.count("*").alias("attempts"),
        F.count_if(~is_usable).alias("failed_attempts"),
        F.max_by(
            F.struct(*_HEADER_COLUMNS, loaded_at.alias("answered_at")),
            F.when(is_usable, loaded_at),
        ).alias("answer"),
    )
    return block_stats.select("block_number", "attempts", "failed_attempts", "answer.*")


def ingest_blocks(
    inbox: Inbox, attempts: Table, quarantine: Table, status: Table
) -> DataStreamWriter:
    """Parse each response once, append it to ``attempts`` and update ``status``. Invalid payloads go to ``quarantine``.

    Counts are recomputed from ``attempts`` rather than incremented, so replaying a response or batch is idempotent.
    """

    def process_batch(batch_df: DataFrame) -> None:
        parsed = stage(batch_df.distinct())
        insert_if_absent(
            quarantine,
            parsed.filter(~F.col("usable")).select(*_ATTEMPT_KEY, "data"),
            _ATTEMPT_KEY,
        )
        attempts.append(parsed.drop("data"))
        affected_partitions = attempts.partitions_of(parsed)
        status.replace(
            affected_partitions,
            compute_block_status(attempts.read(affected_partitions)),
        )

    invalid_payload = F.when(~F.col("usable"), F.col("data")).alias("data")
    responses = parse_block_responses(inbox.read("raw_blocks"), "data").select(
        *_ATTEMPT_KEY, *_HEADER_COLUMNS, "usable", invalid_payload
    )
    return foreach_batch(responses, process_batch, attempts, quarantine)


def stream_block_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Stream block responses into the ``block_status`` table, writing invalid ones to ``block_quarantine``."""
    sources, output_dir = Sources(spark, source_dir), resolve_output_dir(
        spark, output_dir
    )
    attempts, quarantine, status = (
        open_table(spark, output_dir, f"block_{name}", CHAIN_LAYOUT)
        for name in ("attempts", "quarantine", "status")
    )
    run_stream(
        lambda inbox: ingest_blocks(inbox, attempts, quarantine, status),
        sources,
        ["raw_blocks"],
        stream,
    )
    return status.read()
