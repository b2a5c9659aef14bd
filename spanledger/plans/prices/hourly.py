"""Hourly prices built from raw provider quotes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanledger.functions.money import is_positive_finite
from spanledger.functions.time import (
    HOUR,
    to_microseconds,
    shift_timestamp,
    utc_hour,
    utc_month,
)
from spanledger.operators.bounds import get_column_max
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.prices.assets import get_latest_listings
from spanledger.plans.prices.lookup import PRICE_KEY
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout, Partitioning
from spanledger.sources.table import save_table

# Queries read long time series for a few tokens, so partition by month and sort files by token.
PRICE_LAYOUT = Layout(
    Partitioning("month", "hour", utc_month), sort_by=PRICE_KEY, writers=16
)


def quote_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating quotes per token and hour: latest quote, then latest correction."""
    return [F.desc("quoted_at"), F.desc("quote_loaded_at"), F.desc("price")]


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive, finite price and expose their ingestion time as ``quote_loaded_at``."""
    valid_quotes = quotes.filter(is_positive_finite("price"))
    return valid_quotes.select(
        *PRICE_KEY,
        "price",
        "quoted_at",
        F.col("_inserted_timestamp").alias("quote_loaded_at")
    )


def build_candles(quotes: DataFrame) -> DataFrame:
    """Build OHLC candles per token, provider and hour from deduplicated quotes."""
    group_keys = ("token_address", "provider", "hour")
    distinct_quotes = (
        quotes.filter(is_positive_finite("price"))
        .select(*group_keys, "quoted_at", "price")
        .distinct()
    )
    sort_key = F.struct("quoted_at", "price")
    return distinct_quotes.groupBy(*group_keys).agg(
        F.min(sort_key)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(sort_key)["price"].alias("close"),
        F.count("*").alias("quotes"),
    )


def forward_fill_prices(quotes: DataFrame, carry_hours: int) -> DataFrame:
    """Return one price per token and hour, forward-filling gaps for up to ``carry_hours``.

    Each quoted hour is exploded into only the hours it covers, which avoids a cross join of tokens and hours.
    """
    valid_quotes = filter_valid_quotes(quotes).withColumn("hour", utc_hour("hour"))
    latest_quotes = first_per_key(valid_quotes, PRICE_KEY, quote_dedup_order())
    # Deduplication limits each token's window partition to one row per hour, regardless of quote volume.
    next_quote_hour = F.lead("hour").over(
        Window.partitionBy("token_address").orderBy("hour")
    )
    fill_end = F.least(
        shift_timestamp("hour", carry_hours * HOUR),
        shift_timestamp(next_quote_hour, -HOUR),
        get_column_max(valid_quotes, "hour"),
    )
    fill_ranges = latest_quotes.select(
        "token_address",
        "price",
        F.col("hour").alias("source_hour"),
        fill_end.alias("last_hour"),
    )
    hour_sequence = F.sequence(
        F.unix_micros("source_hour"),
        F.unix_micros("last_hour"),
        F.lit(to_microseconds(HOUR)),
    )
    hour = F.timestamp_micros("instant")
    return fill_ranges.withColumn("instant", F.explode(hour_sequence)).select(
        "token_address",
        hour.alias("hour"),
        "price",
        "source_hour",
        (hour > F.col("source_hour")).alias("is_imputed"),
    )


def build_published_prices(
    quotes: DataFrame, listings: DataFrame, carry_hours: int
) -> DataFrame:
    """Forward-fill prices and add each token's verified flag. In both inputs, a null token is the native coin."""
    # Wrap the join key in a struct so that the native coin's null address matches itself.
    join_key = F.struct("token_address").alias("token")
    verified_tokens = materialize_if_large(
        get_latest_listings(listings)
        .filter("is_verified")
        .select(join_key, "is_verified")
    )
    filled_prices = forward_fill_prices(quotes, carry_hours).select("*", join_key)
    flagged_prices = join_lookup(
        filled_prices, verified_tokens, ["token"], like=quotes.select(join_key)
    ).fillna({"is_verified": False})
    return flagged_prices.select(*PRICE_KEY, "price", "is_verified", "is_imputed")


def price_ohlc_hourly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``price_candles`` table from provider quotes. A null token is the native coin."""
    quotes = Sources(spark, source_dir).read("token_prices")
    return save_table(build_candles(quotes), output_dir, "price_candles", PRICE_LAYOUT)


def price_hourly_filled(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    carry_hours: int = 24
) -> DataFrame:
    """Build the ``prices_filled`` table from raw quotes, forward-filling short gaps."""
    quotes = (
        Sources(spark, source_dir).read("token_prices").dropna(subset="token_address")
    )
    return save_table(
        forward_fill_prices(quotes, carry_hours),
        output_dir,
        "prices_filled",
        PRICE_LAYOUT,
    )


def prices_hourly_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    carry_hours: int = 24
) -> DataFrame:
    """Build the ``prices_hourly`` table, used by all valuations, from quotes and listings.

    If written to the source directory, it supersedes the upstream table of the same name.
    """
    read = Sources(spark, source_dir).read
    prices = build_published_prices(
        read("token_prices"), read("asset_metadata"), carry_hours
    )
    return save_table(prices, output_dir, "prices_hourly", PRICE_LAYOUT)
