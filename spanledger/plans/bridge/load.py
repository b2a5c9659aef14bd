"""Incremental, full and backfill loads of the bridge activity table."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.time import DAY, day_start
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.operators.upsert import replace_groups
from spanledger.plans.bridge import build
from spanledger.plans.bridge.feeds import (
    select_incremental_deliveries,
    union_feeds,
    get_global_cutoff,
)
from spanledger.plans.bridge.heal import build_healed_groups
from spanledger.plans.bridge.outline import dates_near, get_load_stats
from spanledger.plans.bridge.storage import (
    BLOCK_GROUP_KEY,
    LAYOUT,
    ROW_KEY,
    get_or_seed_activity_table,
)
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.table import Table
from spanledger.sources.workspace import scratch_folder


class RunAbortedError(RuntimeError):
    """Raised when a run is deliberately aborted before its update is committed."""


def build_incremental_batch(
    stored_df: DataFrame,
    sources: Sources,
    settings: RunSettings,
    load_stats_df: DataFrame | None = None,
) -> DataFrame:
    """Build the complete block groups for an incremental run, including healed groups if healing is enabled.

    If ``load_stats_df`` (from ``get_load_stats``) is provided, ``stored_df`` is read only for healing.
    """
    load_times_df = stored_df if load_stats_df is None else load_stats_df
    cutoff = get_global_cutoff(load_times_df, settings.lookback)
    deliveries_df = select_incremental_deliveries(
        union_feeds(sources.read), load_times_df, cutoff, settings
    )
    batch_df = build.build_transfers(deliveries_df, sources, settings.home_chain)
    if settings.heal:
        healed_df = build_healed_groups(stored_df, sources, cutoff, settings)
        outbound_df = healed_df.filter(
            F.col("destination_chain") != settings.home_chain
        )
        # Break timestamp ties in favour of incoming rows, which are the only ones with a non-null feed.
        order_by = [
            F.desc("_inserted_timestamp"),
            F.col("feed").isNull(),
            *BLOCK_GROUP_KEY,
        ]
        batch_df = first_per_key(
            batch_df.unionByName(outbound_df, allowMissingColumns=True),
            ["_id"],
            order_by,
        )
    return build.with_audit_columns(batch_df, settings)


def load(table: Table, sources: Sources, settings: RunSettings) -> None:
    """Load the feeds incrementally, or run a full refresh if requested or if the table does not exist."""
    with scratch_folder(sources.spark):
        if settings.mode == "full" or not table.exists:
            table.overwrite(build.build_all_transfers(sources, settings))
        else:
            load_stats_df = get_load_stats(table)
            batch_df = build_incremental_batch(
                table.read(), sources, settings, load_stats_df
            )
            find_partitions = (
                None if load_stats_df is None else partial(dates_near, load_stats_df)
            )
            replace_groups(table, batch_df, BLOCK_GROUP_KEY, locate=find_partitions)


def rebuild_date_range(
    sources: Sources, first_day: date, last_day: date, settings: RunSettings
) -> DataFrame:
    """Return the rows a full refresh would produce for block dates ``first_day`` to ``last_day``, inclusive."""
    block_time = F.col("block_timestamp")
    in_range = (block_time >= day_start(F.lit(first_day))) & (
        block_time < day_start(F.lit(last_day + DAY))
    )
    deliveries_df = union_feeds(sources.read)
    candidates_df = build.get_outbound_candidates(
        deliveries_df, sources.read("chain_directory"), settings.home_chain
    )
    # A correction can move a transfer out of the range, so its out-of-range versions must be ranked too.
    # Only their ranking columns are needed.
    out_of_range_df = candidates_df.filter(~in_range | block_time.isNull()).select(
        *build.RANKING_COLUMNS
    )
    ids_df = materialize_if_large(
        deliveries_df.filter(in_range).select("_id").distinct()
    )
    other_versions_df = join_lookup(
        out_of_range_df, ids_df, ["_id"], "left_semi", like=deliveries_df
    )
    best_df = build.select_best_candidates(
        candidates_df.filter(in_range).unionByName(
            other_versions_df, allowMissingColumns=True
        )
    )
    return build.with_audit_columns(
        build.enrich_transfers(
            best_df.filter(in_range), sources, deliveries_df.filter(in_range)
        ),
        settings,
    )


def backfill(
    table: Table,
    sources: Sources,
    first_day: date,
    last_day: date,
    settings: RunSettings,
) -> None:
    """Overwrite the partitions from ``first_day`` to ``last_day`` with the output of ``rebuild_date_range``."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    days = [
        first_day + DAY * offset for offset in range((last_day - first_day).days + 1)
    ]
    with scratch_folder(sources.spark):
        table.replace(days, rebuild_date_range(sources, first_day, last_day, settings))


def bridge_incremental_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Update the activity table from recently ingested feed rows and return the full table."""
    sources = Sources(spark, source_dir)
    table = get_or_seed_activity_table(sources, output_dir)
    load(table, sources, settings)
    return table.read()


def bridge_feed_reload(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    feeds: tuple[str, ...] = ("layerzero_feed",),
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Run the incremental load with a full reload of the given feeds, e.g. after an upstream fix."""
    return bridge_incremental_load(
        spark, source_dir, output_dir, settings=replace(settings, reload_feeds=feeds)
    )


def bridge_heal_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Run the incremental load and repair existing rows with late-arriving lookup data in the same commit."""
    return bridge_incremental_load(
        spark, source_dir, output_dir, settings=replace(settings, heal=True)
    )


def bridge_restart_after_stop(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Simulate crash recovery: abort a load after it writes data files, then rerun it from the on-disk state.

    Readers see the previous version between attempts, and the retry gives the same result as an uninterrupted run.
    """

    def abort_before_commit(written_df: DataFrame) -> None:
        raise RunAbortedError(
            f"stopped with {len(written_df.inputFiles())} files written but not published"
        )

    sources = Sources(spark, source_dir)
    path = get_or_seed_activity_table(sources, output_dir).path
    with suppress(RunAbortedError):
        load(Table(spark, path, LAYOUT, audit=abort_before_commit), sources, settings)
    reopened_table = Table(spark, path, LAYOUT)
    load(reopened_table, sources, settings)
    return reopened_table.read()


def bridge_date_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date(2024, 1, 17),
    last_day: date = date(2024, 1, 19),
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Backfill a block date range from the feeds and return all rows, flagging backfilled ones as ``rebuilt``."""
    sources = Sources(spark, source_dir)
    table = get_or_seed_activity_table(sources, output_dir)
    backfill(table, sources, first_day, last_day, settings)
    return table.scan().select(
        *ROW_KEY,
        F.col("block_date")
        .between(first_day, last_day)
        .eqNullSafe(True)
        .alias("rebuilt"),
        "block_number",
        "block_timestamp",
        "platform",
        "destination_chain",
        "token_decimals",
        "amount",
        "amount_usd",
        "token_is_verified",
    )
