"""Reports that diagnose missing or invalid USD values and estimate replacements."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.money import USD_CAP, is_positive_finite
from spanledger.functions.time import DAY, utc_date, utc_hour
from spanledger.operators.cumulative import median, rank_values
from spanledger.operators.joins import join_as_of, join_lookup
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.bridge.storage import ROW_KEY
from spanledger.plans.prices.lookup import PRICE_KEY, deduplicate_prices
from spanledger.plans.reports.transfers import get_current_transfers
from spanledger.sources.catalog import Sources


def is_missing_only_price() -> Column:
    """Return a predicate for rows that have a decimal-adjusted token amount but no USD value."""
    return (
        F.col("amount_usd").isNull()
        & F.col("token_decimals").isNotNull()
        & F.col("amount").isNotNull()
    )


def count_missing_usd_reasons(
    activity: DataFrame, contracts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count rows without a valid USD value by day and first matching reason.

    "fixable" means that the row could be priced with the current lookup tables.
    """
    usd = F.col("amount_usd")
    is_incomplete = (
        F.col("token_address").isNull()
        | F.col("block_timestamp").isNull()
        | F.col("amount_unadj").isNull()
    )
    row_reason = F.when(usd.isNotNull(), "implausible").when(
        is_incomplete, "incomplete_row"
    )
    # Pre-aggregate to at most three rows per token and hour to avoid skew in the joins.
    gap_counts = (
        activity.filter(usd.isNull() | F.isnan(usd) | (usd >= USD_CAP))
        .groupBy(
            "token_address",
            utc_hour("block_timestamp").alias("hour"),
            row_reason.alias("own_fault"),
        )
        .agg(F.count("*").alias("transfers"))
    )

    has_decimals = F.col("token_decimals").isNotNull().alias("has_decimals")
    contract_metadata = contracts.select(
        F.col("contract_address").alias("token_address"), has_decimals
    )
    non_null_prices = prices.filter(F.col("price").isNotNull())
    priced_tokens = non_null_prices.select(
        "token_address", F.lit(True).alias("priced_ever")
    ).distinct()
    priced_token_hours = non_null_prices.select(
        *PRICE_KEY, F.lit(True).alias("priced_then")
    ).distinct()
    lookup_reason = (
        F.when(F.col("has_decimals").isNull(), "no_contract")
        .when(~F.col("has_decimals"), "no_decimals")
        .when(F.col("priced_ever").isNull(), "never_priced")
        .when(F.col("priced_then").isNull(), "no_price_that_hour")
        .otherwise("fixable")
    )
    return (
        gap_counts.join(priced_token_hours, list(PRICE_KEY), "left")
        .join(contract_metadata, "token_address", "left")
        .join(priced_tokens, "token_address", "left")
        .groupBy(
            utc_date("hour").alias("day"),
            F.coalesce("own_fault", lookup_reason).alias("reason"),
        )
        .agg(
            F.sum("transfers").alias("transfers"),
            F.count_distinct("token_address").alias("tokens"),
        )
    )


def estimate_missing_usd(
    activity: DataFrame, prices: DataFrame, max_age: timedelta
) -> DataFrame:
    """Estimate USD values for unpriced rows from the token's latest price in the preceding ``max_age``, if any."""
    passthrough_cols = (*ROW_KEY, "token_address", "block_timestamp")
    unpriced = (
        activity.filter(is_missing_only_price())
        .select(*passthrough_cols, "amount")
        .dropna(subset=list(passthrough_cols))
    )
    valid_prices = deduplicate_prices(prices.filter(is_positive_finite("price")))
    price_history = valid_prices.select(
        "token_address", F.col("hour").alias("price_hour"), "price"
    )
    priced = join_as_of(
        unpriced,
        price_history,
        ["token_address"],
        "block_timestamp",
        "price_hour",
        max_age,
    )
    return priced.select(
        *passthrough_cols,
        "price_hour",
        "price",
        (F.col("amount") * F.col("price")).alias("estimated_usd")
    )


def find_price_outliers(
    activity: DataFrame, factor: float, least_rows: int
) -> DataFrame:
    """Find transfers whose implied price is more than ``factor`` times above or below the token's exact median.

    Values under one dollar are excluded because rounding to cents distorts their implied price. Tokens with fewer
    than ``least_rows`` eligible transfers are also excluded. ``over_cap`` flags values the public view already nulls.
    """
    usd = F.col("amount_usd")
    implied_price = F.col("implied_price")
    is_eligible = (
        is_positive_finite("amount") & is_positive_finite("amount_usd") & (usd >= 1)
    )
    priced = materialize_if_large(
        get_current_transfers(activity)
        .filter(F.col("token_address").isNotNull() & is_eligible)
        .select(
            "_id",
            "token_address",
            "amount_usd",
            F.try_divide(usd, "amount").alias("implied_price"),
        )
    )
    ranked = rank_values(priced, ["token_address"], "implied_price").filter(
        F.col("overall") >= least_rows
    )
    medians = materialize_if_large(
        ranked.groupBy("token_address").agg(
            median("implied_price").alias("median_price")
        )
    )
    is_outlier = (implied_price > F.col("median_price") * factor) | (
        implied_price < F.col("median_price") / factor
    )
    return join_lookup(
        priced, medians, ["token_address"], "inner", where=is_outlier
    ).withColumn("over_cap", usd >= USD_CAP)


def usd_gap_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report by day why transfers have no valid USD value, and how many repricing would fix."""
    read = Sources(spark, source_dir).read
    return count_missing_usd_reasons(
        read("bridge_activity"), read("token_contracts"), read("prices_hourly")
    )


def usd_last_known_price(
    spark: SparkSession, source_dir: str, *, max_age: timedelta = DAY
) -> DataFrame:
    """Estimate a USD value for unpriced transfers from the token's last known price."""
    read = Sources(spark, source_dir).read
    return estimate_missing_usd(read("bridge_activity"), read("prices_hourly"), max_age)


def usd_outliers(
    spark: SparkSession, source_dir: str, *, factor: float = 20.0, least_rows: int = 5
) -> DataFrame:
    """Flag transfers whose implied price is far from the token's median, which a fixed USD cap can miss."""
    return find_price_outliers(
        Sources(spark, source_dir).read("bridge_activity"), factor, least_rows
    )
