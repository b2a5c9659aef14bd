"""Tables parsed from raw RPC responses, with watermarks to track their freshness.

Each stored table records the row count and latest ingestion time of its inputs. Readers reparse any blocks that have
received responses since, so a job's result never depends on when the table was last refreshed. Raw responses are
assumed to be appended or expired, but never updated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanledger.functions.time import to_microseconds
from spanledger.operators.joins import join_lookup, filter_by_keys
from spanledger.operators.sizing import materialize_if_large
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_BLOCK_RANGE, Layout
from spanledger.sources.table import Progress, open_table

# Partition chain tables by block number because, unlike the block timestamp, it is always known.
CHAIN_LAYOUT = Layout(BY_BLOCK_RANGE, sort_by=("block_number",))


class Watermark(NamedTuple):
    """Progress through one raw table: ``answers`` rows read, ``settled`` of them ingested before ``open_since``."""

    answers: int
    settled: int
    open_since: int


def _filter_landed_since(raw_df: DataFrame, since_micros: int) -> DataFrame:
    return raw_df.filter(
        F.col("_inserted_timestamp") >= F.timestamp_micros(F.lit(since_micros))
    )


def compute_watermark(
    raw_df: DataFrame,
    lookback: timedelta = timedelta(0),
    previous: Watermark | None = None,
) -> Watermark:
    """Compute the watermark covering all of ``raw_df``. A ``previous`` watermark lets the scan skip older files."""
    recent_df = (
        _filter_landed_since(raw_df, previous.open_since) if previous else raw_df
    )
    latest_micros, row_count = recent_df.agg(
        F.max(F.unix_micros("_inserted_timestamp")), F.count("*")
    ).first()
    row_count = raw_df.count() if previous else row_count
    if latest_micros is None:
        return Watermark(row_count, row_count, previous.open_since if previous else 0)
    open_since = latest_micros + 1 - to_microseconds(lookback)
    return Watermark(
        row_count,
        row_count
        - (_filter_landed_since(raw_df, open_since).count() if lookback else 0),
        open_since,
    )


def _is_up_to_date(raw_df: DataFrame, watermark: Watermark) -> bool:
    recent_count = _filter_landed_since(raw_df, watermark.open_since).count()
    return (
        recent_count == watermark.answers - watermark.settled
        and raw_df.count() <= watermark.answers
    )


def find_blocks_to_refresh(
    raw_dfs: Sequence[DataFrame], progress: Progress
) -> DataFrame | None:
    """Return the block numbers to reparse, given ``progress`` with one watermark per raw table.

    Return None if a full rebuild is needed: no progress was recorded, or late data arrived behind a watermark.
    """
    if progress is None:
        return None
    watermarks = [Watermark(*entry) for entry in progress]
    recent_dfs = [
        _filter_landed_since(df, watermark.open_since)
        for df, watermark in zip(raw_dfs, watermarks, strict=True)
    ]
    if any(
        df.count() - recent_df.count() > watermark.settled
        for df, recent_df, watermark in zip(
            raw_dfs, recent_dfs, watermarks, strict=True
        )
    ):
        return None
    return materialize_if_large(
        reduce(
            DataFrame.union, (df.select("block_number") for df in recent_dfs)
        ).distinct()
    )


@dataclass(frozen=True)
class ParsedTable:
    """A table that ``parse`` derives from the named raw tables. Each block depends only on its own responses."""

    name: str
    raw_names: tuple[str, ...]
    parse: Callable[..., DataFrame]

    def build(self, sources: Sources, output_dir: str | None) -> DataFrame:
        """Rebuild the table from all raw responses and return the stored result."""
        raw_dfs = [sources.read(name) for name in self.raw_names]
        table = open_table(sources.spark, output_dir, self.name, CHAIN_LAYOUT)
        table.overwrite(self.parse(*raw_dfs), [compute_watermark(df) for df in raw_dfs])
        return table.read()

    def read(self, sources: Sources) -> DataFrame:
        """Return the same rows as a full parse, reusing the stored table for blocks that are up to date."""
        table = sources.written(self.name)
        if table and not all(map(sources.has, self.raw_names)):
            return table.read()
        raw_dfs = [sources.read(name) for name in self.raw_names]
        progress = table and table.progress
        if progress and all(
            _is_up_to_date(df, Watermark(*entry))
            for df, entry in zip(raw_dfs, progress, strict=True)
        ):
            return table.read()
        if (stale_blocks := find_blocks_to_refresh(raw_dfs, progress)) is None:
            return self.parse(*raw_dfs)
        reparsed_df = self.parse(*(filter_by_keys(df, stale_blocks) for df in raw_dfs))
        return join_lookup(
            table.read().select(*reparsed_df.columns),
            stale_blocks,
            stale_blocks.columns,
            "left_anti",
        ).union(reparsed_df)
