"""An index from transfer id to partition dates, kept in streaming state for partition pruning.

A correction can move a transfer to any date, and its id does not identify the partition of the previous version.
Without this index, every batch would need a full table scan to find its ids.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.session import create_isolated_session
from spanledger.sources import files
from spanledger.sources.table import Table
from spanledger.sources.workspace import create_staging_dir
from spanledger.streaming.runner import Inbox, foreach_batch

# RocksDB keeps the state on disk, and changelog checkpointing saves only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Receives a batch, all partition dates seen for its ids, and the stream id to record as the table's progress.
ApplyBatch = Callable[[DataFrame, list[str | None], str], None]


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session with the RocksDB state store, for jobs whose state grows with the number of transfers."""
    return create_isolated_session(spark, _ROCKSDB_STATE_CONF)


def foreach_batch_with_dates(
    inbox: Inbox,
    stream_df: DataFrame,
    partition_date: Column,
    process_batch: ApplyBatch,
    table: Table,
    *other_tables: Table,
) -> DataStreamWriter:
    """Like ``foreach_batch``, but also pass ``process_batch`` the ``table`` partitions that may hold the batch's ids.

    ``partition_date`` maps a stream row to its date partition in ``table``. Unless this stream was the table's last
    writer, the state is first seeded with the table's existing ids.
    """
    stream_id = _get_stream_id(inbox)
    seed_dir = f"{inbox.progress_dir}/known_ids"
    if table.exists and table.progress != stream_id:
        table.scan().select(
            "_id", F.col(table.layout.partitioning.name).alias("day")
        ).write.parquet(seed_dir, "append")
    files.ensure_dir(inbox.spark, seed_dir)
    id_dates = stream_df.select("_id", partition_date.alias("day"))
    id_dates = id_dates.union(
        inbox.spark.readStream.schema(id_dates.schema).parquet(seed_dir)
    )
    # Wrap the date in a struct so collect_set keeps null, the partition for rows without a timestamp.
    date_sets = (
        id_dates.groupBy("_id")
        .agg(F.collect_set(F.struct("day")).alias("_days"))
        .drop("_id")
    )

    def handle_batch(batch_df: DataFrame) -> None:
        staged = _stage_in_session(inbox.spark, batch_df)
        date_rows = (
            staged.select(F.inline("_days"))
            .select(F.col("day").cast("string"))
            .distinct()
            .collect()
        )
        process_batch(
            staged.filter(F.col("_days").isNull()).drop("_days"),
            [day for (day,) in date_rows],
            stream_id,
        )

    combined = stream_df.unionByName(date_sets, allowMissingColumns=True)
    return foreach_batch(combined, handle_batch, table, *other_tables).outputMode(
        "update"
    )


def _stage_in_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Stage a batch as Parquet and read it back in the job's session rather than the streaming query's.

    Spark disables adaptive query execution for stateful streams. Without it, small shuffle partitions are not coalesced
    and a table's rebalancing is ignored, so every shuffle partition would write a file to every date partition.
    """
    staging_dir = create_staging_dir(spark)
    batch_df.write.parquet(staging_dir)
    return spark.read.schema(batch_df.schema).parquet(staging_dir)


def _get_stream_id(inbox: Inbox) -> str:
    """Get or create the stream's id, stored in the checkpoint directory so it has the same lifetime as the state."""
    if not files.exists(inbox.spark, path := f"{inbox.progress_dir}/mark"):
        files.create_text(inbox.spark, path, uuid4().hex)
    return files.read_text(inbox.spark, path)
