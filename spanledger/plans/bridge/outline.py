"""Load statistics for the bridge activity table, used to compute the incremental cutoff and prune partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.operators.sizing import is_broadcastable
from spanledger.sources.layout import Layout, Partitioning
from spanledger.sources.table import NULL_PARTITION, Table

BLOCKS_PER_BUCKET = 1024

_DATE_PARTITIONING = Partitioning("block_date", "block_date")


def _block_bucket() -> Column:
    return F.call_function("div", "block_number", F.lit(BLOCKS_PER_BUCKET)).alias(
        "block_bucket"
    )


def _aggregate_load_stats(stored: DataFrame) -> DataFrame:
    max_timestamp = F.max("_inserted_timestamp").alias("_inserted_timestamp")
    return stored.groupBy(
        F.col("block_date").cast("string").alias("block_date"),
        "platform",
        _block_bucket(),
    ).agg(max_timestamp)


def get_load_stats(table: Table) -> DataFrame | None:
    """Return the latest ``_inserted_timestamp`` per ``block_date``, ``platform`` and ``block_bucket``.

    Statistics are stored in ``<table>/outline`` with the table version they describe. Only partitions changed
    since that version, by any job, are rescanned. Returns None if there are no statistics yet and the table is
    small enough that reading it directly is faster.
    """
    stats_table = Table(table.spark, f"{table.path}/outline", Layout())
    if not stats_table.exists:
        if is_broadcastable(stored := table.scan()):
            return None
        stats_table.overwrite(_aggregate_load_stats(stored), table.version)
    elif changed_dates := table.changed_since(stats_table.progress):
        unchanged_df = stats_table.read().filter(
            ~F.coalesce("block_date", F.lit(NULL_PARTITION)).isin(*changed_dates)
        )
        stats_table.overwrite(
            unchanged_df.unionByName(
                _aggregate_load_stats(table.scan(changed_dates))
            ).hint("rebalance"),
            table.version,
        )
    return stats_table.read()


def dates_near(outlined: DataFrame, blocks: DataFrame) -> list[str | None]:
    """Return the date partitions with a row in the same bucket as any ``block_number`` in ``blocks``."""
    return _DATE_PARTITIONING.of(
        outlined.join(
            blocks.select(_block_bucket()).distinct(), "block_bucket", "left_semi"
        )
    )
