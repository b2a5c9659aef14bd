"""Backfill (heal) stored transfers with late-arriving token metadata, prices or verification changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.money import valid_usd_or_null, total
from spanledger.functions.time import utc_hour
from spanledger.operators.bounds import prune_to_ranges
from spanledger.operators.joins import join_lookup
from spanledger.operators.sizing import nothing_settled, materialize_if_large
from spanledger.plans.bridge.build import derive_valuation_columns
from spanledger.plans.bridge.feeds import get_global_cutoff
from spanledger.plans.bridge.storage import BLOCK_GROUP_KEY, ROW_KEY, TRANSFER_COLUMNS
from spanledger.plans.prices.lookup import (
    PRICE_KEY,
    with_contract_metadata,
    with_hourly_price,
    with_metadata_and_price,
)
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources

_VALUATION_COLUMNS = ("token_decimals", "amount", "amount_usd", "token_is_verified")


def _is_incomplete(cutoff: Column) -> Column:
    """Match rows before the cutoff that lack decimals or a USD value. The lookback rebuilds newer rows anyway."""
    return (F.col("_inserted_timestamp") < cutoff) & (
        F.col("token_decimals").isNull() | F.col("amount_usd").isNull()
    )


def _select_heal_check_columns(stored: DataFrame) -> DataFrame:
    """Select only the columns required to check whether a row needs healing."""
    hour = utc_hour("block_timestamp").alias("hour")
    return stored.select(
        *ROW_KEY,
        *BLOCK_GROUP_KEY,
        "token_address",
        hour,
        "token_decimals",
        "amount_usd",
    )


def _with_awaiting_flags(
    candidates: DataFrame, sources: Sources, cutoff: Column, settings: RunSettings
) -> DataFrame:
    """Flag the rows from ``_select_heal_check_columns`` that recent decimals or a recent quote could backfill."""
    arrived_recently = (
        F.col("_inserted_timestamp") > settings.run_time - settings.heal_window
    )
    contracts = sources.read("token_contracts").filter(
        arrived_recently & F.col("token_decimals").isNotNull()
    )
    quotes = sources.read("token_prices").filter(
        arrived_recently & F.col("price").isNotNull()
    )
    contract_keys = contracts.select(
        F.col("contract_address").alias("token_address"),
        F.lit(True).alias("_described"),
    )
    quote_keys = quotes.select(*PRICE_KEY, F.lit(True).alias("_quoted")).distinct()

    flagged = join_lookup(
        candidates, materialize_if_large(contract_keys), ["token_address"]
    )
    flagged = join_lookup(
        flagged, materialize_if_large(quote_keys), PRICE_KEY, like=candidates
    )
    return flagged.withColumns(
        {
            "awaiting_decimals": _is_incomplete(cutoff)
            & F.col("token_decimals").isNull()
            & F.col("_described"),
            "awaiting_price": _is_incomplete(cutoff)
            & F.col("amount_usd").isNull()
            & F.col("_quoted"),
        }
    )


def _has_late_lookup_data() -> Column:
    return (F.col("awaiting_decimals") | F.col("awaiting_price")).eqNullSafe(True)


def find_late_groups(
    stored: DataFrame, sources: Sources, cutoff: Column, settings: RunSettings
) -> DataFrame:
    """Return the block groups with pre-cutoff rows that recent decimals or quotes could backfill, with row counts."""
    flagged = _with_awaiting_flags(
        _select_heal_check_columns(stored).filter(_is_incomplete(cutoff)),
        sources,
        cutoff,
        settings,
    )
    counts = (
        F.count_if(name).alias(name) for name in ("awaiting_decimals", "awaiting_price")
    )
    return (
        flagged.filter(_has_late_lookup_data()).groupBy(*BLOCK_GROUP_KEY).agg(*counts)
    )


def find_reverified_tokens(
    asset_metadata: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the tokens whose verified flag recently changed in either direction, with the latest ``changed_at``."""
    changed_at = F.col("is_verified_modified_timestamp")
    recent_changes = asset_metadata.filter(
        changed_at > settings.run_time - settings.verification_window
    )
    return (
        recent_changes.dropna(subset="token_address")
        .groupBy("token_address")
        .agg(F.max(changed_at).alias("changed_at"))
    )


def derive_repriced_columns() -> dict[str, Column]:
    """Derive the USD value and verified flag from the stored amount and the ``with_hourly_price`` lookup."""
    return {
        "amount_usd": F.when(
            F.col("token_decimals").isNotNull(), F.col("amount") * F.col("price")
        ),
        "token_is_verified": derive_valuation_columns()["token_is_verified"],
    }


def build_healed_groups(
    stored: DataFrame, sources: Sources, cutoff: Column, settings: RunSettings
) -> DataFrame:
    """Return all rows of the block groups that need healing, with the updates applied.

    In a group with late metadata or prices, all rows are recomputed. In a group that only has a re-verified
    token, that token's rows are repriced and the others pass through unchanged, since the whole group is
    replaced and they would otherwise be lost. Destinations are never updated.
    """
    reverified_tokens = materialize_if_large(
        find_reverified_tokens(sources.read("asset_metadata"), settings)
    )
    is_reverified = F.col("changed_at").isNotNull()
    candidates = join_lookup(
        _select_heal_check_columns(stored), reverified_tokens, ["token_address"]
    ).filter(is_reverified | _is_incomplete(cutoff))
    rows_to_heal = _with_awaiting_flags(
        materialize_if_large(candidates), sources, cutoff, settings
    ).filter(is_reverified | _has_late_lookup_data())
    groups = materialize_if_large(
        rows_to_heal.groupBy(*BLOCK_GROUP_KEY).agg(
            F.max(_has_late_lookup_data()).alias("_late")
        )
    )

    pruned = prune_to_ranges(stored.select(*TRANSFER_COLUMNS), "block_number", groups)
    group_rows = materialize_if_large(
        join_lookup(pruned, groups, BLOCK_GROUP_KEY, "inner")
    )
    flagged = join_lookup(group_rows, reverified_tokens, ["token_address"])
    enriched = with_metadata_and_price(
        flagged,
        sources.read("token_contracts"),
        sources.read("prices_hourly"),
        group_rows,
    )
    repriced_columns = derive_repriced_columns()
    healed_columns = {
        name: F.when(F.col("_late"), recomputed)
        .when(F.col("changed_at").isNotNull(), repriced_columns.get(name, F.col(name)))
        .otherwise(F.col(name))
        for name, recomputed in derive_valuation_columns().items()
    }
    return enriched.withColumns(healed_columns).select(*TRANSFER_COLUMNS)


def _read_late_group_rows(
    sources: Sources, settings: RunSettings, *extra_columns: str
) -> DataFrame:
    """Read the late groups' stored rows, including ``extra_columns``, joined to current metadata and prices."""
    stored = sources.read("bridge_activity")
    groups = find_late_groups(
        stored, sources, get_global_cutoff(stored, settings.lookback), settings
    )
    projected = stored.select(
        *ROW_KEY,
        *BLOCK_GROUP_KEY,
        "block_timestamp",
        "token_address",
        "amount_unadj",
        *extra_columns,
    )
    group_rows = join_lookup(
        projected, materialize_if_large(groups), BLOCK_GROUP_KEY, "left_semi"
    )
    enriched = with_contract_metadata(
        group_rows, sources.read("token_contracts"), like=projected
    )
    return with_hourly_price(enriched, sources.read("prices_hourly"), like=projected)


def heal_worklist(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """List the block groups that a heal pass must reprocess because decimals or a price arrived late."""
    sources = Sources(spark, source_dir)
    stored = sources.read("bridge_activity")
    groups = find_late_groups(
        stored, sources, get_global_cutoff(stored, settings.lookback), settings
    )
    return groups.join(
        stored.groupBy(*BLOCK_GROUP_KEY).agg(F.count("*").alias("stored_rows")),
        list(BLOCK_GROUP_KEY),
    )


def heal_late_metadata(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Return the rows of the late block groups with symbol, amount and USD value recomputed."""
    healed = _read_late_group_rows(
        Sources(spark, source_dir), settings, "destination_chain"
    ).withColumns(derive_valuation_columns())
    return healed.select(
        *ROW_KEY,
        *BLOCK_GROUP_KEY,
        "destination_chain",
        "token_address",
        "token_symbol",
        *_VALUATION_COLUMNS,
    )


def newly_verified_tokens(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """List the tokens whose verification changed recently, with the number of ``stored_rows`` a heal would reprice."""
    sources = Sources(spark, source_dir)
    usage_counts = (
        sources.read("bridge_activity")
        .groupBy("token_address")
        .agg(F.count("*").alias("stored_rows"))
    )
    reverified_tokens = find_reverified_tokens(sources.read("asset_metadata"), settings)
    return reverified_tokens.join(usage_counts, "token_address", "left").fillna(
        {"stored_rows": 0}
    )


def heal_newly_verified(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Return the stored transfers of recently re-verified tokens, repriced."""
    sources = Sources(spark, source_dir)
    passthrough_columns = (*ROW_KEY, *BLOCK_GROUP_KEY, "token_address")
    stored = sources.read("bridge_activity").select(
        *passthrough_columns, "block_timestamp", "token_decimals", "amount"
    )
    reverified_tokens = materialize_if_large(
        find_reverified_tokens(sources.read("asset_metadata"), settings)
    )
    rows_to_reprice = materialize_if_large(
        join_lookup(stored, reverified_tokens, ["token_address"], "left_semi")
    )
    priced = with_hourly_price(rows_to_reprice, sources.read("prices_hourly"))
    return priced.withColumns(derive_repriced_columns()).select(
        *passthrough_columns, *_VALUATION_COLUMNS
    )


def _summarize_heal_impact(df: DataFrame) -> DataFrame:
    comparison = df.withColumns(
        {f"healed_{name}": value for name, value in derive_valuation_columns().items()}
    )
    usd_before = valid_usd_or_null("amount_usd")
    usd_after = valid_usd_or_null("healed_amount_usd")
    gains_decimals = (
        F.col("token_decimals").isNull() & F.col("healed_token_decimals").isNotNull()
    )
    return comparison.groupBy("token_address").agg(
        F.count("*").alias("rows_healed"),
        F.count_if(gains_decimals).alias("gained_decimals"),
        F.count_if(usd_before.isNull() & usd_after.isNotNull()).alias("gained_usd"),
        F.count_if(usd_before.isNotNull() & usd_after.isNull()).alias("lost_usd"),
        F.count_if(
            F.col("token_is_verified") != F.col("healed_token_is_verified")
        ).alias("flag_changes"),
        total(usd_before).alias("usd_before"),
        total(usd_after).alias("usd_after"),
    )


def heal_impact(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Dry-run healing the late groups and summarize the changes per token."""
    baseline_columns = ("token_decimals", "amount_usd", "token_is_verified")
    with nothing_settled():
        return _summarize_heal_impact(
            _read_late_group_rows(
                Sources(spark, source_dir), settings, *baseline_columns
            )
        )
