"""Upserts of feed rows into a narrow transfer ledger without lookup enrichment."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.operators.ranking import latest_per_key
from spanledger.operators.upsert import merge
from spanledger.plans.bridge.feeds import conform_feed
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_BLOCK_DATE, Layout
from spanledger.sources.table import Table, open_table

LEDGER_COLUMNS = (
    "_id",
    "block_number",
    "block_timestamp",
    "platform",
    "version",
    "sender",
    "token_address",
    "amount_unadj",
    "_inserted_timestamp",
)
LEDGER_LAYOUT = Layout(BY_BLOCK_DATE, sort_by=("block_timestamp",))


def get_or_create_ledger(sources: Sources, output_dir: str | None) -> Table:
    """Return the ledger, seeded from ``bridge_activity`` on first use. ``action`` records each row's last operation."""
    table = open_table(sources.spark, output_dir, "transfer_ledger", LEDGER_LAYOUT)
    if not table.exists:
        table.overwrite(
            sources.read("bridge_activity").select(
                *LEDGER_COLUMNS, F.lit("kept").alias("action")
            )
        )
    return table


def _read_deliveries(sources: Sources, feed: str) -> DataFrame:
    return conform_feed(sources.read(feed), feed).select(*LEDGER_COLUMNS)


def merge_by_key(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feed: str = "layerzero_feed",
    keys: tuple[str, ...] = ("_id",),
    conditions: tuple[str, ...] = (),
) -> DataFrame:
    """Upsert the latest version of each transfer in a feed into the ledger and return the ledger.

    ``conditions`` are additional SQL predicates that a match must satisfy, such as
    ``batch._inserted_timestamp > target._inserted_timestamp``.
    """
    sources = Sources(spark, source_dir)
    table = get_or_create_ledger(sources, output_dir)
    batch_df = latest_per_key(_read_deliveries(sources, feed), "_id")
    merge(
        table,
        batch_df,
        keys,
        conditions=[F.expr(condition) for condition in conditions],
        action_column="action",
    )
    return table.read()


def merge_dynamic_range(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feed: str = "stargate_feed",
    loaded_since: datetime = datetime(2024, 1, 21, tzinfo=UTC),
    keys: tuple[str, ...] = ("_id",),
    range_column: str = "block_timestamp",
) -> DataFrame:
    """Upsert a feed's recent transfers into the ledger, matching only within the batch's time range.

    Cost scales with the batch rather than the ledger. The trade-off is that a transfer is duplicated if its
    existing row falls outside the range.
    """
    sources = Sources(spark, source_dir)
    table = get_or_create_ledger(sources, output_dir)
    batch_df = latest_per_key(
        _read_deliveries(sources, feed).filter(
            F.col("_inserted_timestamp") >= loaded_since
        ),
        "_id",
    )
    merge(table, batch_df, keys, range_column=range_column, action_column="action")
    return table.read()
