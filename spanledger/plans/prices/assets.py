"""Build the directory of tokens listed by price providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.operators.ranking import first_per_key
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.table import save_table


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the listing with the most recently modified ``is_verified`` flag for each token.

    Ties prefer verified listings. A null flag is treated as false.
    """
    order = [
        F.desc_nulls_last("is_verified_modified_timestamp"),
        F.desc("is_verified"),
        "asset_id",
    ]
    return first_per_key(
        listings.fillna({"is_verified": False}), ["token_address"], order
    )


def build_assets(
    listings: DataFrame, contracts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per listed token with its latest listing, listing count, metadata and latest price."""
    valid_listings = listings.filter(F.col("token_address").isNotNull())
    latest_listings = get_latest_listings(valid_listings)
    listing_counts = valid_listings.groupBy("token_address").agg(
        F.count_distinct("asset_id").alias("listings")
    )
    metadata = contracts.withColumnRenamed("contract_address", "token_address").drop(
        "_inserted_timestamp"
    )
    latest_prices = (
        prices.filter(F.col("price").isNotNull())
        .groupBy("token_address")
        .agg(
            F.max_by("price", "hour").alias("last_price"),
            F.max("hour").alias("last_price_hour"),
        )
    )
    return (
        latest_listings.select(
            "token_address", "asset_id", "is_verified", "is_verified_modified_timestamp"
        )
        .join(listing_counts, "token_address")
        .join(metadata, "token_address", "left")
        .join(latest_prices, "token_address", "left")
    )


def asset_directory(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``assets`` table from provider listings, contract metadata and each token's latest price."""
    read = Sources(spark, source_dir).read
    assets = build_assets(
        read("asset_metadata"), read("token_contracts"), read("prices_hourly")
    )
    return save_table(assets, output_dir, "assets", Layout(sort_by=("token_address",)))
