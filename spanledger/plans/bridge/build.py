"""Build bridge activity rows from deliveries: one per transfer, with valuation and audit columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.money import to_token_units, to_cents
from spanledger.operators.ranking import first_per_key
from spanledger.plans.bridge.chains import resolve_destinations
from spanledger.plans.bridge.feeds import delivery_dedup_order, union_feeds
from spanledger.plans.bridge.storage import (
    ROW_KEY,
    TRANSFER_COLUMNS,
    get_activity_table,
)
from spanledger.plans.prices.lookup import (
    with_contract_metadata,
    with_metadata_and_price,
)
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources

# This platform's events include a token symbol, which is used as a fallback when metadata is missing.
SYMBOL_FALLBACK_PLATFORM = "axelar"

# The columns that ``select_best_candidates`` needs to rank candidates.
RANKING_COLUMNS = ("feed", *ROW_KEY, "matched_by", "directory_id", "destination_chain")


def get_outbound_candidates(
    deliveries: DataFrame, directory: DataFrame, home_chain: str
) -> DataFrame:
    """Return each delivery's candidate rows whose resolved destination is non-null and not the home chain.

    This filter runs before deduplication, so a correction to the home chain leaves the earlier version in place.
    """
    return resolve_destinations(deliveries, directory).filter(
        F.col("destination_chain") != home_chain
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate to one row per transfer: its latest delivery with that delivery's most reliable directory match."""
    id_matches_first = F.col("matched_by").isin("both", "id").desc()
    order_by = [
        *delivery_dedup_order(),
        id_matches_first,
        F.asc_nulls_last("directory_id"),
        F.col("destination_chain"),
    ]
    return first_per_key(candidates, ["_id"], order_by)


def resolve_symbol() -> Column:
    """Return the contract's symbol, falling back to the row's symbol for ``SYMBOL_FALLBACK_PLATFORM`` only."""
    return F.coalesce(
        "contract_symbol",
        F.when(F.col("platform") == SYMBOL_FALLBACK_PLATFORM, F.col("token_symbol")),
    )


def derive_valuation_columns() -> dict[str, Column]:
    """Return the columns derived from the raw amount and the ``with_metadata_and_price`` lookups; USD is unrounded.

    If decimals are missing, the amount stays raw and the USD value is null, as it would be off by orders of magnitude.
    """
    units = to_token_units(F.col("amount_unadj"), F.col("contract_decimals"))
    return {
        "token_symbol": F.col("contract_symbol"),
        "token_decimals": F.col("contract_decimals"),
        "amount": F.when(
            F.col("contract_decimals").isNull(), F.col("amount_unadj").cast("double")
        ).otherwise(units),
        "amount_usd": units * F.col("price"),
        "token_is_verified": F.coalesce("price_is_verified", F.lit(False)),
    }


def enrich_transfers(
    transfers: DataFrame, sources: Sources, like: DataFrame
) -> DataFrame:
    """Add symbol, decimals, amount, USD value rounded to cents and verified flag to transfers derived from ``like``."""
    valuation_columns = derive_valuation_columns()
    valuation_columns |= {
        "token_symbol": resolve_symbol(),
        "amount_usd": to_cents(valuation_columns["amount_usd"]),
    }
    contracts = sources.read("token_contracts")
    prices = sources.read("prices_hourly")
    return with_metadata_and_price(transfers, contracts, prices, like).withColumns(
        valuation_columns
    )


def build_transfers(
    deliveries: DataFrame, sources: Sources, home_chain: str
) -> DataFrame:
    """Build one enriched row per transfer from the deliveries, including its source ``feed``."""
    best_candidates = select_best_candidates(
        get_outbound_candidates(deliveries, sources.read("chain_directory"), home_chain)
    )
    return enrich_transfers(best_candidates, sources, deliveries).select(
        *TRANSFER_COLUMNS, "feed"
    )


def row_id() -> Column:
    """Return the public surrogate key of a transfer."""
    return F.md5("_id")


def with_audit_columns(transfers: DataFrame, settings: RunSettings) -> DataFrame:
    """Select the table's columns in order, adding the surrogate key and this run's timestamp and id."""
    return transfers.select(
        *TRANSFER_COLUMNS,
        row_id().alias("complete_bridge_activity_id"),
        F.lit(settings.run_time).alias("inserted_timestamp"),
        F.lit(settings.run_time).alias("modified_timestamp"),
        F.lit(settings.run_id).alias("_invocation_id"),
    )


def build_all_transfers(sources: Sources, settings: RunSettings) -> DataFrame:
    """Build all table rows from the full feed history."""
    return with_audit_columns(
        build_transfers(union_feeds(sources.read), sources, settings.home_chain),
        settings,
    )


def bridge_full_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the bridge activity table from the full feed history, overwriting any existing table."""
    sources = Sources(spark, source_dir)
    table = get_activity_table(sources, output_dir)
    table.overwrite(build_all_transfers(sources, settings))
    return table.read()


def token_symbol_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each stored row's symbol against current metadata, and report its source and whether it changed."""
    sources = Sources(spark, source_dir)
    passthrough_columns = (*ROW_KEY, "platform", "token_address")
    stored = sources.read("bridge_activity").select(
        *passthrough_columns, "token_symbol"
    )
    symbol = resolve_symbol()
    symbol_source = (
        F.when(F.col("contract_symbol").isNotNull(), "contract")
        .when(symbol.isNotNull(), "row")
        .otherwise("none")
    )
    return with_contract_metadata(stored, sources.read("token_contracts")).select(
        *passthrough_columns,
        symbol.alias("token_symbol"),
        symbol_source.alias("symbol_source"),
        (~symbol.eqNullSafe(F.col("token_symbol"))).alias("changed"),
    )
