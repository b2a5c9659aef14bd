"""Resolve the events each contract can emit from its own ABI and, for proxies, its implementations' ABIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.event_layouts import parse_event_declarations
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.traces import TRACES
from spanledger.plans.decoding.registry import abi_hash, get_distinct_abis
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.table import save_table
from spanledger.sources.workspace import scratch_folder, stage

_EVENT_KEY = ("contract_address", "signature", "indexed_mask")


def _select_best_submissions(submissions: DataFrame, abis: DataFrame) -> DataFrame:
    """Select one submission per address among ``abis``, preferring verified, then latest, then lowest ABI string."""
    hashed = submissions.dropna(subset="contract_address").select("*", abi_hash())
    valid_submissions = join_lookup(
        hashed, abis.select("abi_hash"), ["abi_hash"], "left_semi"
    )
    order_by = [
        ~F.col("source").eqNullSafe("verified"),
        F.desc("submitted_at"),
        "abi",
        "source",
    ]
    best_submissions = first_per_key(
        valid_submissions.withColumn("described_by", F.lower("contract_address")),
        ["described_by"],
        order_by,
    )
    return best_submissions.select(
        "described_by", F.col("source").alias("abi_source"), "abi_hash"
    )


def _find_implementations(traces: DataFrame) -> DataFrame:
    is_valid_delegatecall = (
        (F.col("call_type") == "DELEGATECALL")
        & F.col("trace_succeeded")
        & F.col("from_address").isNotNull()
    )
    group_keys = F.col("from_address").alias("contract_address"), F.col(
        "to_address"
    ).alias("described_by")
    return (
        traces.filter(is_valid_delegatecall)
        .groupBy(*group_keys)
        .agg(F.max("block_number").alias("last_block"))
    )


def resolve_contract_events(submissions: DataFrame, traces: DataFrame) -> DataFrame:
    """Return one row per contract, event signature and indexed input mask.

    A contract's implementations are the targets of its successful delegate calls, not resolved transitively. The
    lowest ``preference`` is kept: the contract's own ABI first, then the implementation called in the highest block,
    then the lowest address, then the first entry in the ABI. Each distinct ABI is parsed once.
    """
    abis = stage(get_distinct_abis(submissions))
    direct_abis = stage(_select_best_submissions(submissions, abis))
    inherited_abis = join_lookup(
        materialize_if_large(_find_implementations(traces)),
        direct_abis,
        ["described_by"],
        "inner",
    )
    contract_abis = direct_abis.withColumn(
        "contract_address", F.col("described_by")
    ).unionByName(
        inherited_abis.withColumn("abi_source", F.lit("inherited")),
        allowMissingColumns=True,
    )
    events = abis.select(
        "abi_hash",
        F.posexplode(parse_event_declarations("abi")).alias("place", "event"),
    )
    contract_events = join_lookup(
        materialize_if_large(contract_abis),
        materialize_if_large(events),
        ["abi_hash"],
        "inner",
    )
    preference = F.struct(
        (-F.col("last_block")).alias("recency"), "described_by", "place"
    ).alias("preference")
    candidates = contract_events.select(
        "contract_address", "event.*", "described_by", "abi_source", preference
    )
    return first_per_key(candidates, _EVENT_KEY, ["preference"])


def build_contract_events(sources: Sources, output_dir: str | None) -> DataFrame:
    """Write the ``contract_events`` table, with each event's full ``description``, and return the stored result."""
    with scratch_folder(sources.spark):
        events = resolve_contract_events(
            sources.read("abi_submissions"), TRACES.read(sources)
        )
        return save_table(
            events, output_dir, "contract_events", Layout(sort_by=_EVENT_KEY)
        )


def contract_event_abis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``contract_events`` table, which merges a proxy's own events with those of its implementations."""
    events = build_contract_events(Sources(spark, source_dir), output_dir)
    return events.select(*_EVENT_KEY, "topic_0", "input_names", "described_by")
