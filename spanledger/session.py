"""Spark session setup for these jobs. The recommended configuration affects performance only, not results."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.app.name": "spanledger",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs repeat the same stages, so compile their generated code once and reuse it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query clones its session. With isolated class loaders, each clone would recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    return SparkSession.builder.config(
        map={**RECOMMENDED_CONF, **(settings or {})}
    ).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session in local mode."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Listing local files on the driver is faster than launching a Spark job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Without Hadoop's native library, default streaming checkpointing spawns subprocesses for every file.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    return create_session({**local_conf, **(settings or {})})


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone without affecting jobs in the original session."""
    # The public newSession() would drop any configuration set at runtime.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to an isolated session with ``settings``, or unchanged if its session already has them."""
    spark = df.sparkSession
    if all(spark.conf.get(key) == value for key, value in settings.items()):
        return df
    view_name = f"spanledger_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return create_isolated_session(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
