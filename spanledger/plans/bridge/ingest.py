"""Ingest feeds that land as JSON Lines files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import contains_hex
from spanledger.plans.bridge.feeds import conform_feed
from spanledger.settings import FEEDS
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_LOAD_DATE, Layout
from spanledger.sources.schemas import SCHEMAS
from spanledger.sources.table import save_table
from spanledger.sources.text import read_json_lines, write_json_lines
from spanledger.sources.workspace import resolve_output_dir, scratch_folder, staged


def first_validation_error() -> Column:
    """Return the name of the first validation check that a delivery fails, or null if it is valid."""

    def lacks_hex(column: str) -> Column:
        return F.col(column).isNull() | ~contains_hex(F.col(column))

    failure_conditions = {
        "unreadable_line": F.col("unreadable_line").isNotNull(),
        "block_timestamp": F.col("block_timestamp").isNull(),
        "tx_hash": lacks_hex("tx_hash"),
        "sender": lacks_hex("sender"),
        "token_address": lacks_hex("token_address"),
        "amount_unadj": F.col("amount_unadj").isNull(),
    }
    return F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )


def ingest_landed_feeds(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Validate the rows in ``<landing_dir>/<feed>`` and write them to ``feed_deliveries`` or ``feed_quarantine``.

    Returns both tables, read back after writing. Quarantined rows include their ``problem`` and, if parsing
    failed, the raw line.
    """
    feeds = (
        conform_feed(
            read_json_lines(spark, f"{landing_dir}/{feed_name}", SCHEMAS[feed_name]),
            feed_name,
            "unreadable_line",
        )
        for feed_name in FEEDS
    )
    with staged(
        reduce(DataFrame.unionByName, feeds).withColumn(
            "problem", first_validation_error()
        )
    ) as deliveries:
        valid_deliveries = deliveries.filter(F.col("problem").isNull()).drop(
            "problem", "unreadable_line"
        )
        accepted = save_table(
            valid_deliveries,
            output_dir,
            "feed_deliveries",
            Layout(BY_LOAD_DATE, sort_by=("block_number",)),
        )
        quarantined = save_table(
            deliveries.filter(F.col("problem").isNotNull()),
            output_dir,
            "feed_quarantine",
            Layout(),
        )
    return accepted, quarantined


def feed_file_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest both feeds from JSON Lines files, and return the union of accepted and quarantined rows.

    Reads from ``<landing_dir>/<feed>``. If ``landing_dir`` is omitted, the source tables are first exported to a
    temporary landing directory.
    """
    with scratch_folder(spark) as scratch_dir:
        if landing_dir is None:
            for feed_name in FEEDS:
                write_json_lines(
                    Sources(spark, source_dir).read(feed_name),
                    f"{scratch_dir}/{feed_name}",
                )
        accepted, quarantined = ingest_landed_feeds(
            spark, landing_dir or scratch_dir, resolve_output_dir(spark, output_dir)
        )
    return accepted.unionByName(
        quarantined.drop("unreadable_line"), allowMissingColumns=True
    )
