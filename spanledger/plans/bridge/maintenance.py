"""Maintenance jobs for the bridge activity table: clustering, deduplication and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.operators.bounds import get_column_max
from spanledger.operators.checks import find_duplicate_values
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.upsert import insert_if_absent
from spanledger.plans.bridge.feeds import conform_feed
from spanledger.plans.bridge.storage import (
    BLOCK_GROUP_KEY,
    ROW_KEY,
    TABLE_NAME,
    get_activity_table,
    get_or_seed_activity_table,
)
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.table import Table, open_table
from spanledger.sources.workspace import resolve_output_dir, stage

# Uniquely identifies a row, even if two feeds delivered the same transfer version under different blocks.
_STORED_ROW_KEY = (*ROW_KEY, *BLOCK_GROUP_KEY)


def _read_current_rows(table: Table, sources: Sources) -> DataFrame:
    return table.read() if table.exists else sources.read_as_stored(TABLE_NAME)


def find_superseded_rows(stored_df: DataFrame) -> DataFrame:
    """Return a staged copy of the rows superseded by a newer row with the same ``_id``.

    The full-table shuffle includes only the ids; complete rows are fetched only for duplicate ids.
    """
    duplicates_df = stage(
        join_lookup(
            stored_df, find_duplicate_values(stored_df, "_id"), ["_id"], "left_semi"
        )
    )
    latest_df = first_per_key(
        duplicates_df.select(*_STORED_ROW_KEY),
        ["_id"],
        [F.desc("_inserted_timestamp"), *BLOCK_GROUP_KEY],
    )
    return stage(_exclude_rows(duplicates_df, latest_df))


def _exclude_rows(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return df.join(excluded_df, list(_STORED_ROW_KEY), "left_anti").select(*df.columns)


def bridge_dedupe_repair(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate transfers that moved to another block, keeping the latest row for each.

    Removed rows are archived in ``bridge_activity_removed``. Returns the deduplicated rows with each
    transfer's original row count (``copies``) and earliest load time (``first_loaded``).
    """
    sources = Sources(spark, source_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    table = get_activity_table(sources, output_dir)
    stored_df = _read_current_rows(table, sources)
    superseded_df = find_superseded_rows(stored_df)
    insert_if_absent(
        open_table(spark, output_dir, f"{TABLE_NAME}_removed", Layout()),
        superseded_df,
        _STORED_ROW_KEY,
    )
    if table.exists:
        affected_partitions = table.partitions_of(superseded_df)
        table.replace(
            affected_partitions,
            _exclude_rows(table.read(affected_partitions), superseded_df),
        )
    else:
        table.overwrite(_exclude_rows(stored_df, superseded_df))

    history_df = superseded_df.groupBy("_id").agg(
        F.count("*").alias("older"), F.min("_inserted_timestamp").alias("oldest")
    )
    deduplicated_df = table.read().join(history_df, "_id", "left")
    return deduplicated_df.select(
        *ROW_KEY,
        "block_number",
        "block_timestamp",
        "platform",
        "version",
        "destination_chain",
        "token_address",
        "amount_unadj",
        "amount_usd",
        (F.zeroifnull("older") + 1).alias("copies"),
        F.coalesce("oldest", "_inserted_timestamp").alias("first_loaded"),
    )


def bridge_clustered_layout(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the table for read performance and return statistics per date and platform.

    The table is partitioned by block date and sorted by platform and block within files, with Bloom filters on
    the hash and address columns.
    """
    sources = Sources(spark, source_dir)
    table = get_activity_table(sources, output_dir)
    table.overwrite(_read_current_rows(table, sources))
    grouped = table.scan().groupBy(
        F.col("block_date").cast("date").alias("block_date"), "platform"
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("_id").alias("transfers"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def bridge_schema_append(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feed: str = "stargate_feed",
    new_columns: tuple[str, ...] = ("relay_fee",),
) -> DataFrame:
    """Append a feed's new deliveries without enrichment, adding ``new_columns`` to the table schema.

    Existing files are not rewritten, so their rows read as null in the new columns.
    """
    sources = Sources(spark, source_dir)
    table = get_or_seed_activity_table(sources, output_dir)
    high_watermark = get_column_max(table.read(), "_inserted_timestamp")
    deliveries_df = conform_feed(sources.read(feed), feed, *new_columns)
    new_rows_df = deliveries_df.filter(
        high_watermark.isNull() | (F.col("_inserted_timestamp") > high_watermark)
    )
    table.append(new_rows_df.drop("feed").distinct())
    output_columns = (
        "block_number",
        "platform",
        "token_symbol",
        "amount_unadj",
        "amount_usd",
    )
    return table.read().select(*ROW_KEY, *output_columns, *new_columns)
