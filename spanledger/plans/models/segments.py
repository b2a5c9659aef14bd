"""Segment sender wallets by behaviour using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.money import valid_usd_or_null
from spanledger.sources.catalog import Sources
from spanledger.sources.workspace import checkpoint

FEATURES = ("log_transfers", "log_mean_usd", "log_chains")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_sender_features(bridge_activity: DataFrame) -> DataFrame:
    """Compute log-scaled features per sender: transfer count, mean USD amount and distinct destination chains."""
    transfers = bridge_activity.select(
        F.lower("sender").alias("sender"),
        valid_usd_or_null().alias("usd"),
        "destination_chain",
    )
    return (
        transfers.dropna(subset=["sender", "usd"])
        .groupBy("sender")
        .agg(
            F.ln(F.count("*")).alias("log_transfers"),
            F.log1p(F.avg("usd")).alias("log_mean_usd"),
            F.ln(F.count_distinct("destination_chain")).alias("log_chains"),
        )
    )


def with_segment(features: DataFrame, segments: int) -> DataFrame:
    """Add a zero-based ``segment`` cluster ID. Features are standardised so that they carry equal weight."""
    features = checkpoint(features)
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not standardised:
        return features.withColumn("segment", F.lit(0))
    points = features.withColumn("point", array_to_vector(F.array(*standardised)))
    model = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=segments,
        maxIter=100,
        tol=2e-3,
        seed=1,
    ).fit(points)
    return model.transform(points).drop("point")


def sender_segments(
    spark: SparkSession, source_dir: str, *, segments: int = 4
) -> DataFrame:
    """Segment sender wallets by transfer count, transfer size and number of destination chains."""
    return with_segment(
        build_sender_features(Sources(spark, source_dir).read("bridge_activity")),
        segments,
    )
