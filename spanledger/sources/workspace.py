"""Staging and checkpointing of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spanledger.sources import files

_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "innermost_scratch", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanledger-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _generate_dir_path(spark: SparkSession, label: str) -> str:
    return f"{get_shared_root(spark)}/spanledger-{label}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path on shared storage."""
    return output_dir.rstrip("/") if output_dir else _generate_dir_path(spark, "output")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage for data staged in this context, and delete it on exit."""
    scratch_dir = _generate_dir_path(spark, "scratch")
    fs, hadoop_path = files.resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    reset_token = _current_scratch_dir.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _current_scratch_dir.reset(reset_token)
        fs.delete(hadoop_path, True)


def create_staging_dir(spark: SparkSession) -> str:
    """Return a new staging path, deleted with the enclosing ``scratch_folder`` or, if none, on application exit."""
    if scratch_dir := _current_scratch_dir.get():
        return f"{scratch_dir}/{uuid4().hex}"
    staging_dir = _generate_dir_path(spark, "stage")
    fs, hadoop_path = files.resolve_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return staging_dir


def stage(rows: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet under ``staging_dir`` (default: ``create_staging_dir``) and read them back.

    Unlike a checkpoint, the staged copy supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{staging_dir or create_staging_dir(spark)}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of ``rows`` materialized in a ``scratch_folder`` that is deleted on exit."""
    with scratch_folder(rows.sparkSession):
        yield stage(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving their partitioning."""
    sc = rows.sparkSession.sparkContext
    root = get_shared_root(rows.sparkSession)
    # Spark reads spark.checkpoint.dir only at startup, so a value set later must be applied explicitly.
    if urlparse(root).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(root)
    return rows.checkpoint()
