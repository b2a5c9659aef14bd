"""Exact daily token balances per holder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanledger.functions.big_integers import NUM_LIMBS, from_limbs, to_limbs
from spanledger.functions.money import to_token_units
from spanledger.functions.time import utc_date
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.logs import EVENT_LOGS
from spanledger.plans.chain.transfers import extract_fungible_transfers
from spanledger.plans.prices.lookup import with_contract_metadata
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout, Partitioning
from spanledger.sources.table import save_table
from spanledger.sources.workspace import scratch_folder

_BALANCE_KEY = ("token_address", "holder")
_LAYOUT = Layout(
    Partitioning("month", "day", lambda day: F.trunc(day, "month")),
    (*_BALANCE_KEY, "day"),
    ("holder",),
)


def compute_daily_balances(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate ``extract_fungible_transfers`` output to one row per token, holder and UTC day with activity.

    ``change_raw`` and the cumulative ``balance_raw`` are arbitrary-precision decimal strings. Balances can be negative
    because the history may be incomplete. A self-transfer counts once and does not change the balance.
    """
    sender = F.col("from_address")
    receiver = F.col("to_address")
    credit, debit, self_transfer = (
        F.struct(holder.alias("holder"), F.lit(sign).alias("sign"))
        for holder, sign in ((receiver, 1), (sender, -1), (sender, 0))
    )
    entries = transfers.dropna(subset=["contract_address", "block_timestamp"]).select(
        F.col("contract_address").alias("token_address"),
        utc_date("block_timestamp").alias("day"),
        "raw_amount",
        F.inline(
            F.when(sender == receiver, F.array(self_transfer)).otherwise(
                F.array(credit, debit)
            )
        ),
    )
    change_columns, balance_columns = (
        [f"{prefix}_{index}" for index in range(NUM_LIMBS)]
        for prefix in ("change", "balance")
    )
    limb_sums = [
        F.sum(limb * F.col("sign")).alias(name)
        for name, limb in zip(change_columns, to_limbs("raw_amount"))
    ]
    daily_changes = materialize_if_large(
        entries.groupBy(*_BALANCE_KEY, "day").agg(
            F.count("*").alias("transfers"), *limb_sums
        )
    )

    # Aggregating first limits window skew: even the most active holder has at most one row per token and day.
    cumulative_window = (
        Window.partitionBy(*_BALANCE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_balances = daily_changes.withColumns(
        {
            balance: F.sum(change).over(cumulative_window)
            for balance, change in zip(balance_columns, change_columns)
        }
    )
    raw_amounts = from_limbs(change_columns).alias("change_raw"), from_limbs(
        balance_columns
    ).alias("balance_raw")
    raw_balances = running_balances.select(
        *_BALANCE_KEY, "day", "transfers", *raw_amounts
    )
    balance = to_token_units(F.col("balance_raw"), F.col("contract_decimals")).alias(
        "balance"
    )
    return with_contract_metadata(raw_balances, contracts, like=daily_changes).select(
        *raw_balances.columns, balance
    )


def token_daily_balances(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``token_balances`` table with the exact daily change and running balance per token and holder."""
    sources = Sources(spark, source_dir)
    with scratch_folder(spark):
        balances = compute_daily_balances(
            extract_fungible_transfers(EVENT_LOGS.read(sources)),
            sources.read("token_contracts"),
        )
        return save_table(balances, output_dir, "token_balances", _LAYOUT)
