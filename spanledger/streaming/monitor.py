"""Streaming metrics on each feed's delivery volume and ingestion lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.functions.time import seconds_between, utc_hour, utc_month
from spanledger.operators.upsert import replace_groups
from spanledger.plans.bridge.feeds import union_feeds
from spanledger.session import create_isolated_session
from spanledger.settings import DEFAULT_RUN_SETTINGS, FEEDS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout, Partitioning
from spanledger.sources.table import Table, open_table
from spanledger.streaming.runner import (
    REPLAY_SETTINGS,
    Inbox,
    StreamSettings,
    foreach_batch,
    run_stream,
)

# The state store holds one row per feed, platform and hour, regardless of delivery volume.
STATE_PARTITIONS = 2

_GROUP_KEY = ("load_hour", "feed", "platform")
_LAYOUT = Layout(Partitioning("month", "load_hour", utc_month))


def monitor_feeds(inbox: Inbox, table: Table, lookback: timedelta) -> DataStreamWriter:
    """Maintain delivery metrics per feed, platform and load hour in ``table``. Counts include duplicates.

    There is no watermark, so every delivery is counted regardless of the order in which files arrive.
    """
    deliveries = union_feeds(inbox.read).withColumn(
        "load_hour", utc_hour("_inserted_timestamp")
    )
    lag = seconds_between("block_timestamp", "_inserted_timestamp")
    metrics = deliveries.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("deliveries"),
        F.count_if(lag > lookback.total_seconds()).alias("late_deliveries"),
        F.max(lag).alias("max_lag"),
        F.max("block_number").alias("highest_block"),
    )
    return foreach_batch(
        metrics, lambda updates: replace_groups(table, updates, _GROUP_KEY), table
    ).outputMode("update")


def stream_feed_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = REPLAY_SETTINGS,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Stream metrics for both feeds into the ``feed_monitor`` table to expose stalls, volume spikes and late data."""
    sources = Sources(
        create_isolated_session(
            spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        ),
        source_dir,
    )
    table = open_table(spark, output_dir, "feed_monitor", _LAYOUT)
    run_stream(
        lambda inbox: monitor_feeds(inbox, table, settings.lookback),
        sources,
        FEEDS,
        stream,
    )
    return table.read()
