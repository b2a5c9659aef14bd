"""Exact-match and substring search over stored transfers."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.plans.bridge.storage import ROW_KEY
from spanledger.settings import WATCHED_WALLET
from spanledger.sources.catalog import Sources

WALLET_COLUMNS = (
    "origin_from_address",
    "sender",
    "receiver",
    "destination_chain_receiver",
)

TEXT_COLUMNS = (
    "origin_function_signature",
    "bridge_address",
    "sender",
    "receiver",
    "destination_chain_receiver",
    "destination_chain",
    "token_address",
    "token_symbol",
)


def find_value(df: DataFrame, value: str, columns: Sequence[str]) -> DataFrame:
    """Return rows where any of ``columns`` equals ``value``, listing the matching columns in ``roles``.

    The filter is a simple OR of equality predicates, so it can be pushed down to Parquet Bloom filters and
    dictionaries.
    """
    predicates = {name: F.col(name) == value for name in columns}
    roles = F.concat_ws(
        ",", *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    return df.filter(reduce(or_, predicates.values())).withColumn("roles", roles)


def find_fragments(
    df: DataFrame, fragments: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Search for literal substrings in a single scan, returning one row per (row, column, fragment) match.

    Adds ``column_name``, ``fragment`` and ``matched_value`` (the full column value).
    """
    predicates = {
        (name, fragment): F.col(name).contains(fragment)
        for name, fragment in product(columns, fragments)
    }
    match_structs = [
        F.when(
            predicate,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(fragment).alias("fragment"),
                F.col(name).alias("matched_value"),
            ),
        )
        for (name, fragment), predicate in predicates.items()
    ]
    return df.filter(reduce(or_, predicates.values())).select(
        "*", F.inline(F.array_compact(F.array(*match_structs)))
    )


def bridge_point_lookup(
    spark: SparkSession,
    source_dir: str,
    *,
    value: str = WATCHED_WALLET,
    columns: tuple[str, ...] = WALLET_COLUMNS,
) -> DataFrame:
    """Find all stored transfers that exactly match a wallet address or other value."""
    matches_df = find_value(
        Sources(spark, source_dir).read("bridge_activity"), value, columns
    )
    detail_columns = (
        "destination_chain",
        "token_address",
        "amount_unadj",
        "amount_usd",
    )
    return matches_df.select(
        *ROW_KEY, "block_timestamp", "tx_hash", "roles", *detail_columns
    )


def bridge_substring_lookup(
    spark: SparkSession,
    source_dir: str,
    *,
    fragments: tuple[str, ...] = ("c0ffee", "USD", "wick"),
    columns: tuple[str, ...] = TEXT_COLUMNS,
) -> DataFrame:
    """Search the activity table for substrings of an address, selector, chain name or token symbol."""
    matches_df = find_fragments(
        Sources(spark, source_dir).read("bridge_activity"), fragments, columns
    )
    return matches_df.select(
        *ROW_KEY, "column_name", "fragment", "matched_value", "tx_hash"
    )
