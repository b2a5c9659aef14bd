"""Select the ABI used to decode each contract's logs.

Thousands of contracts share the same large ABI, so the registry holds only its hash and the text is stored
once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import is_address
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.blocks import TX_KEY
from spanledger.plans.chain.traces import TRACES
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.rpc import parse_strict_json
from spanledger.sources.table import save_table
from spanledger.sources.workspace import resolve_output_dir

# ABI submission sources, ordered from most to least trusted.
SUBMISSION_SOURCES = ("verified", "user")


def abi_hash() -> Column:
    """Return the SHA-256 hash of the ABI text, used as a join key."""
    return F.sha2("abi", 256).alias("abi_hash")


def get_distinct_abis(submissions: DataFrame) -> DataFrame:
    """Return ``abi_hash`` and ``abi`` for each distinct ABI that is a non-empty JSON array."""
    # Selecting the text through an aggregate prevents filter pushdown, which would parse every duplicate.
    distinct_abis = submissions.groupBy(abi_hash()).agg(F.first("abi").alias("abi"))
    return distinct_abis.filter(
        F.array_size(parse_strict_json("abi", "array<string>")) > 0
    )


def get_valid_abis(submissions: DataFrame) -> DataFrame:
    """Return the distinct ABIs that are JSON arrays with at least one event or function."""
    entry_types = F.from_json("abi", "array<struct<type string>>")["type"]

    def count_entries(entry_type: str) -> Column:
        return F.array_size(F.filter(entry_types, lambda x: x == entry_type)).alias(
            f"{entry_type}_count"
        )

    abis = get_distinct_abis(submissions).select(
        "*", count_entries("event"), count_entries("function")
    )
    return abis.filter(F.col("event_count") + F.col("function_count") > 0)


def filter_valid_submissions(submissions: DataFrame, abis: DataFrame) -> DataFrame:
    """Keep submissions with a known source, a valid contract address and an ABI from ``get_valid_abis``."""
    address = F.lower("contract_address")
    candidates = submissions.filter(
        F.col("source").isin(*SUBMISSION_SOURCES) & is_address(address)
    ).select(
        address.alias("contract_address"),
        F.col("source").alias("abi_source"),
        "submitted_at",
        abi_hash(),
    )
    return join_lookup(
        materialize_if_large(candidates.distinct()),
        materialize_if_large(abis.drop("abi")),
        ["abi_hash"],
        "inner",
    )


def choose_abis(submissions: DataFrame, traces: DataFrame) -> DataFrame:
    """Select one ABI per contract from validated submissions: the latest from the most trusted source.

    A contract without an ABI inherits one from its most recent DELEGATECALL target that has an ABI, since a
    proxy emits the events of its implementation.
    """
    source_rank = F.array_position(F.lit(list(SUBMISSION_SOURCES)), F.col("abi_source"))
    direct_abis = materialize_if_large(
        first_per_key(
            submissions,
            ["contract_address"],
            [source_rank, F.desc("submitted_at"), "abi_hash"],
        )
    )
    is_delegation = (
        (F.col("call_type") == "DELEGATECALL")
        & F.col("trace_succeeded")
        & is_address(F.col("from_address"))
    )
    # Within a transaction, the first DELEGATECALL targets the implementation; later ones target its libraries.
    delegations = materialize_if_large(
        traces.filter(is_delegation)
        .groupBy(
            F.col("from_address").alias("contract_address"),
            F.col("to_address").alias("inherited_from"),
        )
        .agg(F.max(F.struct(*TX_KEY, -F.col("trace_index"))).alias("last_call"))
    )
    implementations = direct_abis.withColumnRenamed(
        "contract_address", "inherited_from"
    )
    inherited = join_lookup(delegations, implementations, ["inherited_from"], "inner")
    candidates = direct_abis.unionByName(
        inherited.withColumn("abi_source", F.lit("inherited")), allowMissingColumns=True
    )
    return first_per_key(
        candidates, ["contract_address"], [F.desc_nulls_first("last_call")]
    ).drop("last_call")


def contract_abi_registry(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each contract's ABI from ``abi_submissions`` or, for a proxy, from its implementation.

    Writes the ``contract_abis`` and ``abi_texts`` tables and returns ``contract_abis``.
    """
    sources = Sources(spark, source_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    submissions = sources.read("abi_submissions")
    valid_abis = save_table(
        get_valid_abis(submissions), output_dir, "abi_texts", Layout()
    )
    contract_abis = choose_abis(
        filter_valid_submissions(submissions, valid_abis), TRACES.read(sources)
    )
    return save_table(
        contract_abis,
        output_dir,
        "contract_abis",
        Layout(sort_by=("contract_address",)),
    )
