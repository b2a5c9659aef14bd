"""Helpers for running large-scale query plans on small test data and collecting execution metrics."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def create_large_scale_session(
    spark: SparkSession, broadcast_threshold: str = "-1"
) -> SparkSession:
    """Create a session with the given auto-broadcast threshold (disabled by default) and no AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@dataclass
class WorkMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Measure jobs run by all sessions during the block. The yielded metrics are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()
    scheduler = context.dagScheduler()
    first_job_id = scheduler.nextJobId()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    metrics.jobs = scheduler.nextJobId() - first_job_id
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        # Spark retains 1,000 stages. It evicts skipped stages (which did no work) first, then the oldest.
        with suppress(Py4JJavaError):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
