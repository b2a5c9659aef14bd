"""Lookup joins that enrich token transfers with contract metadata and hourly prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanledger.functions.time import utc_hour
from spanledger.operators.bounds import prune_to_ranges
from spanledger.operators.joins import join_lookup
from spanledger.operators.sizing import is_broadcastable, materialize_if_large
from spanledger.sources.workspace import stage

PRICE_KEY = ("token_address", "hour")


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Return one row per token and hour. Published prices contain duplicates, but their values never conflict."""
    return prices.groupBy(*PRICE_KEY).agg(
        F.max("price").alias("price"), F.max("is_verified").alias("is_verified")
    )


def with_contract_metadata(
    df: DataFrame, contracts: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``contract_symbol`` and ``contract_decimals`` for each ``token_address``.

    Both are null for a token without a contract. See ``join_lookup`` for ``like``.
    """
    metadata = contracts.select(
        F.col("contract_address").alias("token_address"),
        F.col("token_symbol").alias("contract_symbol"),
        F.col("token_decimals").alias("contract_decimals"),
    )
    return join_lookup(df, metadata, ["token_address"], like=like)


def with_hourly_price(
    df: DataFrame, prices: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``price`` and ``price_is_verified`` for each ``token_address`` in its block's UTC hour.

    Hours without a price get nulls, with no fallback to adjacent hours. A large price history is pruned to
    the time ranges around ``like``, so ``like`` must cover the block timestamps in ``df``.
    """
    hour = utc_hour("block_timestamp")
    lookup_keys = (df if like is None else like).select(
        "token_address", hour.alias("hour")
    )
    pruned_prices = prune_to_ranges(prices, "hour", lookup_keys).filter(
        F.col("token_address").isNotNull()
    )
    lookup = deduplicate_prices(pruned_prices).withColumnRenamed(
        "is_verified", "price_is_verified"
    )
    return join_lookup(
        df.withColumn("hour", hour), lookup, PRICE_KEY, like=lookup_keys
    ).drop("hour")


def with_metadata_and_price(
    df: DataFrame,
    contracts: DataFrame,
    prices: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the columns from both ``with_contract_metadata`` and ``with_hourly_price``.

    ``like`` must contain every token and block timestamp in ``df``. If neither lookup can be broadcast, both
    are first joined to the distinct tokens and hours in ``like``, so the wide rows are shuffled at most once.
    """
    like = df if like is None else like
    if is_broadcastable(contracts) or is_broadcastable(prices):
        return with_hourly_price(
            with_contract_metadata(df, contracts, like), prices, like
        )
    lookup_keys = stage(
        like.select(
            "token_address", utc_hour("block_timestamp").alias("block_timestamp")
        ).distinct()
    )
    enriched_keys = with_contract_metadata(
        stage(with_hourly_price(lookup_keys, prices)), contracts
    )
    # Rows with a null timestamp still need contract metadata, so join them on a sentinel (-1) that is never a real hour.
    hour_key = {
        "_hour": F.coalesce(F.unix_seconds(utc_hour("block_timestamp")), F.lit(-1))
    }
    lookup = stage(enriched_keys.withColumns(hour_key).drop("block_timestamp"))
    joined = join_lookup(
        df.withColumns(hour_key),
        lookup,
        ["token_address", "_hour"],
        like=like.withColumns(hour_key),
    )
    return joined.drop("_hour")


def with_native_price(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the native coin's ``price`` for the block's hour. The native coin has a null token address."""
    native_prices = deduplicate_prices(
        prices.filter(F.col("token_address").isNull())
    ).select("hour", "price")
    return join_lookup(
        df.withColumn("hour", utc_hour("block_timestamp")),
        materialize_if_large(native_prices),
        ["hour"],
    ).drop("hour")
