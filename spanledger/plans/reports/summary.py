"""Daily summary table, refreshed incrementally by recomputing only the days that changed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.money import valid_usd_or_null, total
from spanledger.functions.time import DAY, day_start, shift_timestamp, utc_date
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_BLOCK_DATE, Layout, Partitioning
from spanledger.sources.table import Table, open_table

SUMMARY_LAYOUT = Layout(Partitioning("summary_day", "day"))


def build_daily_summary(activity: DataFrame) -> DataFrame:
    """Aggregate row count, distinct senders and USD volume by block date and platform."""
    dated_activity = activity.filter(F.col("block_timestamp").isNotNull())
    return dated_activity.groupBy(
        utc_date("block_timestamp").alias("day"), "platform"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sender").alias("senders"),
        total(valid_usd_or_null()).alias("volume_usd"),
    )


def refresh_summary(
    summary: Table, activity: DataFrame, changed_since: datetime
) -> None:
    """Recompute the daily partitions that have rows written or repaired at or after ``changed_since``.

    Distinct sender counts are not additive, so each affected day is recomputed from all of its rows.
    """
    block_time = F.col("block_timestamp")
    changed_rows = activity.filter(
        (F.col("modified_timestamp") >= changed_since) & block_time.isNotNull()
    )
    changed_days = sorted(BY_BLOCK_DATE.of(changed_rows))
    if not changed_days:
        return
    # A timestamp range predicate is pushed down to the file scan, unlike a filter on the derived day.
    in_range = (block_time >= day_start(F.lit(changed_days[0]))) & (
        block_time < shift_timestamp(day_start(F.lit(changed_days[-1])), DAY)
    )
    recomputed = build_daily_summary(activity.filter(in_range)).filter(
        F.col("day").cast("string").isin(changed_days)
    )
    summary.replace(changed_days, recomputed.withColumn("refreshed", F.lit(True)))


def daily_volume_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    changed_since: datetime = datetime(2024, 1, 20, tzinfo=UTC),
) -> DataFrame:
    """Refresh the ``daily_volume`` table with the rows modified since ``changed_since``.

    If the table does not exist, it is first built from the older rows. Recomputed days are flagged as ``refreshed``.
    """
    activity = Sources(spark, source_dir).read("bridge_activity")
    summary = open_table(spark, output_dir, "daily_volume", SUMMARY_LAYOUT)
    if not summary.exists:
        modified_at = F.col("modified_timestamp")
        unchanged_rows = activity.filter(
            modified_at.isNull() | (modified_at < changed_since)
        )
        summary.overwrite(
            build_daily_summary(unchanged_rows).withColumn("refreshed", F.lit(False))
        )
    refresh_summary(summary, activity, changed_since)
    return summary.read()
