"""Streaming hourly volume aggregates that are recomputed when a transfer is corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.functions.money import valid_usd_or_null, total
from spanledger.functions.time import utc_date, utc_hour
from spanledger.operators.ranking import latest_per_key
from spanledger.operators.upsert import upsert_top_ranked
from spanledger.plans.bridge.build import derive_valuation_columns
from spanledger.plans.bridge.feeds import conform_feed
from spanledger.plans.bridge.storage import ROW_KEY
from spanledger.plans.prices.lookup import with_metadata_and_price
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout, partition_by_date
from spanledger.sources.table import Table, open_table
from spanledger.sources.workspace import resolve_output_dir
from spanledger.streaming.runner import (
    REPLAY_SETTINGS,
    Inbox,
    StreamSettings,
    run_stream,
)
from spanledger.streaming.whereabouts import (
    foreach_batch_with_dates,
    create_stateful_session,
)

# Both tables share this layout, so each summary partition is computed from a single transfers partition.
HOURLY_LAYOUT = Layout(partition_by_date("hour", "block_date"))


def compute_hourly_volume(transfers: DataFrame) -> DataFrame:
    """Return the transfer count, the count without a valid USD value, and USD volume per hour and platform."""
    return (
        transfers.filter(F.col("hour").isNotNull())
        .groupBy("hour", "platform")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(valid_usd_or_null().isNull()).alias("unpriced"),
            total(valid_usd_or_null()).alias("volume_usd"),
        )
    )


def track_volume(
    inbox: Inbox, feed: str, sources: Sources, transfers: Table, summary: Table
) -> DataStreamWriter:
    """Upsert each transfer's latest value into ``transfers`` and refresh ``summary`` with ``compute_hourly_volume``.

    Changed date partitions are recomputed rather than adjusted, so corrections leave no rounding drift or empty hours.
    """
    deliveries = conform_feed(inbox.read(feed), feed)

    def process_batch(
        batch_df: DataFrame, dates: list[str | None], stream_id: str
    ) -> None:
        contracts = sources.read("token_contracts")
        prices = sources.read("prices_hourly")
        priced = with_metadata_and_price(
            latest_per_key(batch_df, "_id"), contracts, prices, like=batch_df
        ).select(
            *ROW_KEY,
            utc_hour("block_timestamp").alias("hour"),
            "platform",
            derive_valuation_columns()["amount_usd"].alias("amount_usd"),
        )
        upsert_top_ranked(
            transfers,
            priced,
            ["_id"],
            [F.desc("_inserted_timestamp")],
            within=dates,
            progress=stream_id,
        )
        # Resuming from the last aggregated version also recovers from a failure between the two writes.
        stale_partitions = transfers.changed_since(summary.progress or 0)
        summary.replace(
            stale_partitions,
            compute_hourly_volume(transfers.read(stale_partitions)),
            progress=transfers.version,
        )

    projected = deliveries.select(
        *ROW_KEY, "block_timestamp", "platform", "token_address", "amount_unadj"
    )
    return foreach_batch_with_dates(
        inbox, projected, utc_date("block_timestamp"), process_batch, transfers
    )


def stream_hourly_volume(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feed: str = "stargate_feed",
    stream: StreamSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Stream one feed into the ``hourly_volume`` table, counting only the latest version of each transfer."""
    sources = Sources(create_stateful_session(spark), source_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    transfers = open_table(spark, output_dir, "hourly_volume_transfers", HOURLY_LAYOUT)
    summary = open_table(spark, output_dir, "hourly_volume", HOURLY_LAYOUT)
    run_stream(
        lambda inbox: track_volume(inbox, feed, sources, transfers, summary),
        sources,
        [feed],
        stream,
    )
    return summary.read()
