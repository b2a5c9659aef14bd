"""Incremental refresh of the blocks, transactions, event logs and traces tables."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.operators.joins import filter_by_keys
from spanledger.operators.sizing import materialize_if_large
from spanledger.operators.upsert import replace_groups
from spanledger.plans.chain.blocks import BLOCKS
from spanledger.plans.chain.logs import EVENT_LOGS
from spanledger.plans.chain.parsed import (
    CHAIN_LAYOUT,
    ParsedTable,
    Watermark,
    find_blocks_to_refresh,
    compute_watermark,
)
from spanledger.plans.chain.traces import TRACES
from spanledger.plans.chain.transactions import TRANSACTIONS
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.table import Table, open_table
from spanledger.sources.workspace import resolve_output_dir, scratch_folder

CORE_TABLES = (BLOCKS, TRANSACTIONS, EVENT_LOGS, TRACES)
RAW_TABLES = ("raw_blocks", "raw_receipts", "raw_traces")


def refresh_tables(
    tables: Mapping[ParsedTable, Table],
    raw_tables: Mapping[str, DataFrame],
    lookback: timedelta,
) -> None:
    """Rebuild the blocks with responses ingested since each table's last refresh minus ``lookback``.

    Blocks are replaced in full, so a block shortened or emptied by a reorg keeps no stale rows. Late data older than
    the lookback window is detected by row counts and triggers a full rebuild. Each table commits its watermarks
    together with its data, so an interrupted refresh is safe to rerun.
    """

    @cache
    def get_watermark(name: str, previous: Watermark | None) -> Watermark:
        return compute_watermark(raw_tables[name], lookback, previous)

    for parsed_table, table in tables.items():
        raw_dfs = [raw_tables[name] for name in parsed_table.raw_names]
        with scratch_folder(table.spark):
            if (
                stale_blocks := find_blocks_to_refresh(raw_dfs, table.progress)
            ) is None:
                table.overwrite(
                    parsed_table.parse(*raw_dfs),
                    [get_watermark(name, None) for name in parsed_table.raw_names],
                )
                continue
            progress = [
                get_watermark(name, Watermark(*entry))
                for name, entry in zip(parsed_table.raw_names, table.progress)
            ]
            reparsed_df = parsed_table.parse(
                *(
                    materialize_if_large(filter_by_keys(df, stale_blocks))
                    for df in raw_dfs
                )
            )
            replace_groups(
                table,
                reparsed_df,
                stale_blocks.columns,
                groups=stale_blocks,
                progress=progress,
            )


def core_tables_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_run_before: datetime = datetime(2023, 10, 30, tzinfo=UTC),
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Refresh ``blocks``, ``transactions``, ``event_logs`` and ``traces``, and return the transactions.

    If none of the tables exist, an initial load builds them from responses ingested before ``first_run_before``.
    """
    sources, output_dir = Sources(spark, source_dir), resolve_output_dir(
        spark, output_dir
    )
    tables = {
        parsed_table: open_table(spark, output_dir, parsed_table.name, CHAIN_LAYOUT)
        for parsed_table in CORE_TABLES
    }
    raw_tables = {name: sources.read(name) for name in RAW_TABLES}
    if not any(table.exists for table in tables.values()):
        is_before_cutoff = F.col("_inserted_timestamp") < first_run_before
        refresh_tables(
            tables,
            {name: df.filter(is_before_cutoff) for name, df in raw_tables.items()},
            settings.lookback,
        )
    refresh_tables(tables, raw_tables, settings.lookback)
    return tables[TRANSACTIONS].read()
