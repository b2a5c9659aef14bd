"""Streaming upserts and price backfills for the bridge activity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.functions.time import utc_hour
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.upsert import upsert_top_ranked
from spanledger.plans.bridge.build import build_transfers, row_id
from spanledger.plans.bridge.feeds import delivery_dedup_order, union_feeds
from spanledger.plans.bridge.storage import LAYOUT, ROW_KEY
from spanledger.plans.prices.hourly import quote_dedup_order, filter_valid_quotes
from spanledger.plans.prices.lookup import PRICE_KEY
from spanledger.plans.reports.valuation import is_missing_only_price
from spanledger.settings import DEFAULT_RUN_SETTINGS, FEEDS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_LOAD_DATE, Layout, partition_by_date
from spanledger.sources.table import Table, open_table
from spanledger.streaming.runner import (
    REPLAY_SETTINGS,
    Inbox,
    StreamSettings,
    foreach_batch,
    run_stream,
)
from spanledger.streaming.whereabouts import (
    foreach_batch_with_dates,
    create_stateful_session,
)


def upsert_transfers(
    inbox: Inbox, sources: Sources, table: Table, home_chain: str
) -> DataStreamWriter:
    """Upsert the latest outbound version of each transfer into ``table``.

    A micro-batch may contain only part of a block, so rows are merged by id rather than by block group. The ``feed``
    column is stored as a tiebreaker between feeds across batches.
    """

    def process_batch(
        batch_df: DataFrame, dates: list[str | None], stream_id: str
    ) -> None:
        transfers = build_transfers(batch_df, sources, home_chain).withColumn(
            "complete_bridge_activity_id", row_id()
        )
        upsert_top_ranked(
            table,
            transfers,
            ["_id"],
            delivery_dedup_order(),
            within=dates,
            progress=stream_id,
        )

    return foreach_batch_with_dates(
        inbox,
        union_feeds(inbox.read),
        LAYOUT.partitioning.value(),
        process_batch,
        table,
    )


def backfill_prices(inbox: Inbox, sources: Sources, table: Table) -> DataStreamWriter:
    """Upsert into ``table`` the top-ranked quote for each stored transfer that is missing only a price."""

    def process_batch(quotes: DataFrame) -> None:
        unpriced = sources.read_dates(
            "bridge_activity", partition_by_date("hour", "date").of(quotes)
        ).filter(is_missing_only_price())
        transfers = unpriced.select(
            *ROW_KEY,
            "token_address",
            utc_hour("block_timestamp").alias("hour"),
            "amount",
        )
        with_quotes = join_lookup(
            transfers,
            first_per_key(quotes, PRICE_KEY, quote_dedup_order()),
            PRICE_KEY,
            "inner",
        )
        priced = with_quotes.withColumn(
            "amount_usd", F.col("amount") * F.col("price")
        ).drop("hour", "amount")
        upsert_top_ranked(table, priced, ROW_KEY, quote_dedup_order())

    return foreach_batch(
        filter_valid_quotes(inbox.read("token_prices")), process_batch, table
    )


def stream_bridge_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = REPLAY_SETTINGS,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Stream both feeds into the ``bridge_activity_live`` table. The final result matches a full build."""
    sources = Sources(create_stateful_session(spark), source_dir)
    table = open_table(spark, output_dir, "bridge_activity_live", LAYOUT)
    run_stream(
        lambda inbox: upsert_transfers(inbox, sources, table, settings.home_chain),
        sources,
        FEEDS,
        stream,
    )
    return table.read().drop("feed")


def stream_price_heal(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Stream price quotes and write backfilled prices for stored transfers to the ``healed_prices`` table."""
    sources = Sources(spark, source_dir)
    table = open_table(spark, output_dir, "healed_prices", Layout(BY_LOAD_DATE))
    run_stream(
        lambda inbox: backfill_prices(inbox, sources, table),
        sources,
        ["token_prices"],
        stream,
    )
    return table.read().select(
        *ROW_KEY, "token_address", "quoted_at", "price", "amount_usd"
    )
