"""Choose execution strategies by input size, which is known from file listings before any job runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanledger.sources.workspace import stage

# Below this size, processing the input in a single task is faster than shuffling it.
MIN_REPARTITION_BYTES = 2 * 2**20

# With this much input per core, file splits alone provide full parallelism.
SPLIT_BYTES = 128 * 2**20

_materialization_enabled = ContextVar("may_settle", default=True)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and checkpoints that ``df`` reads."""
    # PySpark has no public API for this. Sum the leaf sizes, since the optimizer's own estimate is only a heuristic.
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the input of ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Stage ``df`` if its input is large, so that it is computed once and its actual size is known.

    A small result derived from a large table then becomes broadcastable. Small inputs are cheaper to read twice.
    """
    return (
        stage(df) if _materialization_enabled.get() and not is_broadcastable(df) else df
    )


@contextmanager
def nothing_settled() -> Iterator[None]:
    """Temporarily disable ``materialize_if_large`` for jobs that must not write. Affects query plans, not results."""
    token = _materialization_enabled.set(False)
    try:
        yield
    finally:
        _materialization_enabled.reset(token)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use only a few. Call this before expensive per-row work.

    Each Parquet row group is read by a single task, and a row group can span an entire file.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not MIN_REPARTITION_BYTES
        < estimate_input_bytes(df)
        < num_cores * SPLIT_BYTES
    ):
        return df
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if 3 * non_empty_partitions <= num_cores else df
