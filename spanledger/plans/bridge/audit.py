"""Load monitoring: previews of the next load, reconciliation of earlier loads, and source lag and freshness."""

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.time import HOUR, seconds_between, utc_date
from spanledger.operators.bounds import get_column_max
from spanledger.operators.cumulative import percentile, rank_values
from spanledger.operators.joins import filter_by_keys
from spanledger.operators.ranking import first_per_key, latest_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.bridge.feeds import delivery_dedup_order, union_feeds
from spanledger.plans.bridge.load import build_incremental_batch
from spanledger.plans.bridge.storage import BLOCK_GROUP_KEY
from spanledger.settings import DEFAULT_RUN_SETTINGS, FEEDS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.schemas import LOAD_TIME_COLUMNS


def reconcile(
    deliveries: DataFrame, stored: DataFrame, feeds_start: datetime, home_chain: str
) -> DataFrame:
    """Return one row for each transfer that differs between the stored table and the feeds.

    The ``finding`` is "missing" if the transfer should have been loaded by now, "stale" if the stored block,
    token or amount differs, and "no_source" if a stored transfer from ``feeds_start`` onward is in no feed.
    """
    was_loaded = F.col("_inserted_timestamp") <= get_column_max(
        stored, "_inserted_timestamp"
    )
    is_expected = (
        was_loaded & (F.lower("destination_chain") != home_chain)
    ).eqNullSafe(True)
    compared_fields = F.struct("block_number", "token_address", "amount_unadj")
    dedup_order = [F.desc("is_expected"), *delivery_dedup_order()]
    deduplicated = first_per_key(
        deliveries.withColumn("is_expected", is_expected), ["_id"], dedup_order
    )
    feed_rows = deduplicated.select(
        "_id",
        "is_expected",
        F.when(F.col("is_expected"), compared_fields).alias("expected"),
    )
    stored_rows = latest_per_key(stored, "_id").select(
        "_id", "block_timestamp", compared_fields.alias("held")
    )

    expected = F.col("expected")
    actual = F.col("held")
    finding = (
        F.when(expected.isNotNull() & actual.isNull(), "missing")
        .when(expected != actual, "stale")
        .when(
            F.col("is_expected").isNull() & (F.col("block_timestamp") >= feeds_start),
            "no_source",
        )
    )
    findings = feed_rows.join(stored_rows, "_id", "full").select(
        "_id",
        finding.alias("finding"),
        expected["block_number"].alias("feed_block"),
        actual["block_number"].alias("stored_block"),
        expected["amount_unadj"].alias("feed_amount"),
        actual["amount_unadj"].alias("stored_amount"),
    )
    return findings.filter(F.col("finding").isNotNull())


def diff_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row per transfer and block group that would change if the batch replaced its block groups.

    The ``change`` is "added", "removed", "corrected" if another version replaces the transfer, or "revalued" if
    the same version gets a different USD value.
    """

    def select_diff_columns(df: DataFrame, suffix: str) -> DataFrame:
        value_columns = F.col("_inserted_timestamp").alias(f"loaded_{suffix}"), F.col(
            "amount_usd"
        ).alias(f"usd_{suffix}")
        return df.select("_id", *BLOCK_GROUP_KEY, *value_columns)

    after = materialize_if_large(select_diff_columns(batch, "after"))
    groups = materialize_if_large(after.select(*BLOCK_GROUP_KEY).distinct())
    replaced_rows = filter_by_keys(select_diff_columns(stored, "before"), groups)
    join_keys = ["_id", *BLOCK_GROUP_KEY]
    before = first_per_key(replaced_rows, join_keys, [F.desc("loaded_before")])
    change = (
        F.when(F.col("loaded_before").isNull(), "added")
        .when(F.col("loaded_after").isNull(), "removed")
        .when(F.col("loaded_before") != F.col("loaded_after"), "corrected")
        .when(~F.col("usd_before").eqNullSafe(F.col("usd_after")), "revalued")
    )
    diff = before.join(after, join_keys, "full").select(
        *join_keys, change.alias("change"), "usd_before", "usd_after"
    )
    return diff.filter(F.col("change").isNotNull())


def compute_arrival_lags(deliveries: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute exact percentiles of the seconds from block to first delivery, per feed, platform and block day."""
    first_deliveries = first_per_key(
        deliveries, ["feed", "_id"], ["_inserted_timestamp"]
    )
    lags = first_deliveries.withColumns(
        {
            "day": utc_date("block_timestamp"),
            "lag": seconds_between("block_timestamp", "_inserted_timestamp"),
        }
    )
    group_keys = ("feed", "platform", "day")
    is_late = F.col("lag") > lookback.total_seconds()
    return (
        rank_values(lags, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum("amount").alias("transfers"),
            F.sum(F.when(is_late, F.col("amount")).otherwise(0)).alias(
                "late_transfers"
            ),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def bridge_load_preview(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Dry-run the next incremental load and list the transfers it would add, remove, correct or revalue."""
    sources = Sources(spark, source_dir)
    stored = sources.read("bridge_activity")
    return diff_batch(stored, build_incremental_batch(stored, sources, settings))


def feed_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    feeds_start: datetime = datetime(2024, 1, 16, tzinfo=UTC),
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Reconcile the stored table with the feeds to find transfers that are missing, stale or without a source."""
    read = Sources(spark, source_dir).read
    return reconcile(
        union_feeds(read), read("bridge_activity"), feeds_start, settings.home_chain
    )


def feed_arrival_lag(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Measure each feed's arrival lag, and count the transfers whose lag exceeds the lookback window."""
    return compute_arrival_lags(
        union_feeds(Sources(spark, source_dir).read), settings.lookback
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    *,
    tables: tuple[str, ...] = (
        *FEEDS,
        "bridge_activity",
        "token_contracts",
        "token_prices",
    ),
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Report each table's latest load time and whether it is fresh. Empty tables are included."""
    sources = Sources(spark, source_dir)

    def summarize_freshness(table_name: str) -> DataFrame:
        loaded_at = F.col(LOAD_TIME_COLUMNS[table_name])
        return sources.read(table_name).agg(
            F.lit(table_name).alias("table_name"),
            F.max(loaded_at).alias("newest_load"),
            (
                seconds_between(F.max(loaded_at), F.lit(settings.run_time))
                / HOUR.total_seconds()
            ).alias("age_hours"),
            F.count("*").alias("row_count"),
            F.count_if(loaded_at >= settings.run_time - settings.freshness).alias(
                "recent_rows"
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_freshness, tables)).withColumn(
        "fresh", F.col("recent_rows") > 0
    )
