"""Utilities for reading tables as file streams and running streaming jobs on live or historical data.

A streaming job is a function from an ``Inbox`` to an unstarted writer. Jobs do not use watermarks, which would drop
late rows. Rows are persisted in partitioned tables, and the state store holds at most their locations. Batch
processing is idempotent, so a restart is safe: at worst it reprocesses a batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spanledger.operators.upsert import compact
from spanledger.sources import files
from spanledger.sources.catalog import Sources
from spanledger.sources.schemas import LOAD_TIME_COLUMNS, SCHEMAS
from spanledger.sources.table import Table
from spanledger.sources.workspace import scratch_folder

# Compact a partition once this many batches have each added a directory to it.
MAX_DIRS = 32


@dataclass(frozen=True)
class StreamSettings:
    """Source and trigger settings for a streaming job. By default, the job replays the stored source tables.

    Attributes:
        inbox_dir: If set, stream the Parquet files that land under "<inbox_dir>/<table>" instead of replaying.
        progress_dir: Checkpoint location for a job that reads from an inbox. Must be unique per job.
        every: Processing-time trigger interval. If unset, the job stops after processing the available files.
        replay_batches: Number of batches to split the stored tables into for a replay.
        batch_bytes: Maximum bytes read per table in one batch; the remaining backlog is left for later batches.
    """

    inbox_dir: str | None = None
    progress_dir: str | None = None
    every: timedelta | None = None
    replay_batches: int = 3
    batch_bytes: int = 64 * 2**30

    def __post_init__(self) -> None:
        if bool(self.inbox_dir) != bool(self.progress_dir):
            raise ValueError("inbox_dir and progress_dir must be given together")
        if self.every and not self.inbox_dir:
            raise ValueError("only a job that follows an inbox can keep running")
        if self.replay_batches < 1:
            raise ValueError("a replay needs at least one batch")


REPLAY_SETTINGS = StreamSettings()


@dataclass(frozen=True)
class Inbox:
    """A landing directory where each table's new Parquet files arrive, at any depth under ``<root>/<table name>``.

    ``progress_dir`` and ``batch_bytes`` come from the consuming job; see ``StreamSettings``.
    """

    spark: SparkSession
    root: str
    progress_dir: str
    batch_bytes: int

    def read(self, name: str) -> DataFrame:
        """Read the table's new files as a stream, using its declared schema."""
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": self.batch_bytes}
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(f"{self.root}/{name}")
        )


StreamingJob = Callable[[Inbox], DataStreamWriter]


def foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None], *tables: Table
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch, then compacts ``tables`` as needed."""

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_folder(stream_df.sparkSession):
            process_batch(batch_df)
        for table in tables:
            compact(table, MAX_DIRS)

    return stream_df.writeStream.foreachBatch(handle_batch)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval`` or, if unset, processes available files and stops."""
    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def run_stream(
    job: StreamingJob,
    sources: Sources,
    table_names: Sequence[str],
    settings: StreamSettings,
) -> None:
    """Run a streaming job over the given tables and block until it terminates."""
    if settings.inbox_dir:
        inbox = Inbox(
            sources.spark,
            settings.inbox_dir,
            settings.progress_dir,
            settings.batch_bytes,
        )
        start(job(inbox), inbox.progress_dir, settings.every).awaitTermination()
    else:
        replay(job, sources, table_names, settings)


def replay(
    job: StreamingJob,
    sources: Sources,
    table_names: Sequence[str],
    settings: StreamSettings,
) -> None:
    """Replay stored tables through a streaming job in load-time order.

    Used to backfill a new job's tables. Rows are split into batches of roughly equal size; the job stops after each
    batch and resumes from its checkpoint for the next.
    """
    spark = sources.spark
    num_batches = settings.replay_batches
    tables = {name: sources.read(name) for name in table_names}
    load_time_cols = {
        name: F.unix_seconds(LOAD_TIME_COLUMNS[name]).alias("at")
        for name in table_names
    }
    load_times = reduce(
        DataFrame.union,
        (tables[name].select(load_time_cols[name]) for name in table_names),
    )
    cutoffs = load_times.approxQuantile(
        "at", [i / num_batches for i in range(1, num_batches + 1)], 0.01
    )[:-1]
    with scratch_folder(spark) as temp_dir:
        for name, df in tables.items():
            batch_col = F.zeroifnull(
                sum(
                    ((load_time_cols[name] > cutoff).cast("int") for cutoff in cutoffs),
                    F.lit(0),
                )
            )
            df.withColumn("wave", batch_col).write.partitionBy("wave").parquet(
                f"{temp_dir}/waiting/{name}"
            )
            if not files.exists(
                spark, first_batch_dir := f"{temp_dir}/waiting/{name}/wave=0"
            ):
                # An empty file still triggers the first batch, in which the job creates its tables.
                df.limit(0).write.parquet(first_batch_dir)
        inbox = Inbox(
            spark, f"{temp_dir}/inbox", f"{temp_dir}/progress", settings.batch_bytes
        )
        for batch_index in range(num_batches):
            for name in table_names:
                if files.exists(
                    spark,
                    pending_dir := f"{temp_dir}/waiting/{name}/wave={batch_index}",
                ):
                    files.move(spark, pending_dir, f"{inbox.root}/{name}/{batch_index}")
            start(job(inbox), inbox.progress_dir).awaitTermination()
