"""Predict which tokens should be verified, to prioritise them for review."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.money import is_positive_finite, valid_usd_or_null
from spanledger.sources.catalog import Sources
from spanledger.sources.workspace import checkpoint

# Labelled tokens whose address ends in one of these digits (about 25%) are held out as the test set.
TEST_SPLIT_SUFFIXES = ("0", "1", "2", "3")

# Decimals that established tokens use.
COMMON_DECIMALS = (6, 8, 18)

# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-3


def label_tokens(contracts: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``label`` and ``split``. The label is true if any listing is verified, and null if none has a flag."""
    labels = listings.groupBy(F.col("token_address").alias("contract_address")).agg(
        F.max("is_verified").alias("label")
    )
    is_held_out = F.substring("contract_address", -1, 1).isin(*TEST_SPLIT_SUFFIXES)
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return contracts.join(labels, "contract_address", "left").withColumn("split", split)


def with_features(
    tokens: DataFrame, prices: DataFrame, bridge_activity: DataFrame
) -> DataFrame:
    """Add ``features`` from token metadata, prices and usage. Verified flags are excluded to avoid label leakage."""
    address = F.col("token_address").alias("contract_address")
    price_stats = (
        prices.filter(is_positive_finite("price"))
        .groupBy(address)
        .agg(
            F.count("*").alias("priced_hours"), F.avg(F.ln("price")).alias("log_price")
        )
    )
    usage_stats = bridge_activity.groupBy(address).agg(
        F.count("*").alias("transfers"),
        F.count(valid_usd_or_null()).alias("priced_transfers"),
        F.avg(F.log1p(valid_usd_or_null())).alias("log_usd"),
    )
    name = F.col("token_name")
    symbol = F.col("token_symbol")
    decimals = F.col("token_decimals")
    feature_exprs = [
        symbol.rlike(r"\A[A-Za-z0-9]{2,10}\z"),
        symbol.isNull(),
        F.octet_length(symbol) > F.length(symbol),
        name.isNull(),
        name != F.trim(name),
        F.log1p(F.length(name)),
        decimals.isNull(),
        decimals.isin(*COMMON_DECIMALS),
        decimals > max(COMMON_DECIMALS),
        F.col("priced_hours").isNotNull(),
        F.log1p("priced_hours"),
        F.asinh("log_price"),
        F.col("transfers").isNotNull(),
        F.log1p("transfers"),
        F.col("priced_transfers") / F.col("transfers"),
        F.col("log_usd"),
    ]
    features = F.array(
        *(F.coalesce(expr.cast("double"), F.lit(0.0)) for expr in feature_exprs)
    )
    joined = tokens.join(price_stats, "contract_address", "left").join(
        usage_stats, "contract_address", "left"
    )
    return joined.select(
        "contract_address", "split", "label", features.alias("features")
    )


def with_probability(examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the positive-class ``probability`` from a model fitted on the "train" split only."""
    examples = checkpoint(examples).withColumn("features", array_to_vector("features"))
    training = examples.filter(F.col("split") == "train").withColumn(
        "target", F.col("label").cast("double")
    )
    verified_count, train_count = training.agg(
        F.count_if("label"), F.count("*")
    ).first()
    if verified_count in (0, train_count):
        scored = examples
        probability = F.lit((verified_count + 1) / (train_count + 2))
    else:
        # The L2 penalty acts as a fixed prior on the weights, so it weakens as the training set grows.
        estimator = LogisticRegression(
            labelCol="target",
            probabilityCol="odds",
            regParam=10 / train_count,
            tol=1e-4,
        )
        scored = estimator.fit(training).transform(examples)
        probability = vector_to_array(F.col("odds"))[1]
    return scored.select(
        "contract_address",
        "split",
        "label",
        _clip_probability(probability).alias("probability"),
    )


def _clip_probability(probability: Column) -> Column:
    return F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )


def token_verification_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the probability that each known token should be verified, using logistic regression."""
    read = Sources(spark, source_dir).read
    tokens = label_tokens(read("token_contracts"), read("asset_metadata"))
    return with_probability(
        with_features(tokens, read("prices_hourly"), read("bridge_activity"))
    )
