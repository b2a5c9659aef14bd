"""Streaming jobs that deduplicate feed deliveries and alert on large transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.functions.money import valid_usd_or_null
from spanledger.operators.upsert import insert_if_absent
from spanledger.plans.bridge.build import derive_valuation_columns
from spanledger.plans.bridge.feeds import DELIVERY_KEY, union_feeds
from spanledger.plans.prices.lookup import with_metadata_and_price
from spanledger.settings import DEFAULT_RUN_SETTINGS, FEEDS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_LOAD_DATE, Layout
from spanledger.sources.table import Table, open_table
from spanledger.streaming.runner import (
    REPLAY_SETTINGS,
    Inbox,
    StreamSettings,
    foreach_batch,
    run_stream,
)

# A replayed delivery keeps its original load time, so deduplication reads one partition however late it arrives.
DELIVERY_LAYOUT = Layout(BY_LOAD_DATE)


def deduplicate_deliveries(inbox: Inbox, output: Table) -> DataStreamWriter:
    """Append each delivery to ``output`` exactly once. Corrections count as separate deliveries."""
    deliveries = union_feeds(inbox.read).select(
        *DELIVERY_KEY,
        "block_number",
        "block_timestamp",
        "platform",
        "version",
        "destination_chain_id",
        "destination_chain",
        "token_address",
        "amount_unadj",
    )
    return foreach_batch(
        deliveries,
        lambda batch_df: insert_if_absent(output, batch_df, DELIVERY_KEY),
        output,
    )


def emit_large_transfer_alerts(
    inbox: Inbox, sources: Sources, alerts: Table, least_usd: float, home_chain: str
) -> DataStreamWriter:
    """Append one row to ``alerts`` for each outbound delivery of a verified token worth at least ``least_usd``."""
    outbound = (
        union_feeds(inbox.read)
        .withColumn("destination_chain", F.lower("destination_chain"))
        .filter(F.col("destination_chain") != home_chain)
        .select(
            *DELIVERY_KEY,
            "sender",
            "destination_chain",
            "block_timestamp",
            "token_address",
            "amount_unadj",
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        contracts = sources.read("token_contracts")
        prices = sources.read("prices_hourly").filter("is_verified")
        priced = with_metadata_and_price(
            batch_df.distinct(), contracts, prices, like=batch_df
        ).withColumns(derive_valuation_columns())
        large_transfers = priced.filter(valid_usd_or_null() >= least_usd)
        alert_rows = large_transfers.select(
            *DELIVERY_KEY, "sender", "destination_chain", "token_symbol", "amount_usd"
        )
        insert_if_absent(alerts, alert_rows, DELIVERY_KEY)

    return foreach_batch(outbound, process_batch, alerts)


def stream_replay_dedupe(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Stream both feeds into the ``distinct_deliveries`` table, dropping replays and keeping corrections."""
    output = open_table(spark, output_dir, "distinct_deliveries", DELIVERY_LAYOUT)
    run_stream(
        lambda inbox: deduplicate_deliveries(inbox, output),
        Sources(spark, source_dir),
        FEEDS,
        stream,
    )
    return output.read()


def stream_large_transfer_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    least_usd: float = 10_000.0,
    stream: StreamSettings = REPLAY_SETTINGS,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Stream both feeds and record each large transfer of a verified token in the ``transfer_alerts`` table."""
    sources = Sources(spark, source_dir)
    home_chain = settings.home_chain
    alerts = open_table(spark, output_dir, "transfer_alerts", DELIVERY_LAYOUT)
    run_stream(
        lambda inbox: emit_large_transfer_alerts(
            inbox, sources, alerts, least_usd, home_chain
        ),
        sources,
        FEEDS,
        stream,
    )
    return alerts.read()
