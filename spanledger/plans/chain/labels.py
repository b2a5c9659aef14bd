"""Address labels for the home chain, derived from the label store shared by all chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import is_address
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.contracts import ADDRESS_LAYOUT, extract_contract_creations
from spanledger.plans.chain.traces import TRACES
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.table import save_table

_LABEL_COLUMNS = ("project_name", "label_type", "address_name")


def get_current_labels(label_store: DataFrame, chain: str) -> DataFrame:
    """Return the current label for each labelled address on ``chain``.

    The store is a change log, so only the latest edit per address and source applies. A deletion removes only
    that source's label. The remaining labels are ranked curated first, then by recency.
    """
    edits = label_store.filter(F.lower(F.trim("blockchain")) == chain).withColumn(
        "address", F.lower(F.trim("address"))
    )
    edits = edits.filter(is_address(F.col("address"))).fillna(
        {"is_curated": False, "is_deleted": False}
    )
    latest_first = F.desc("modified_timestamp")
    curated_first = F.desc("is_curated")
    latest_edits = first_per_key(
        edits,
        ["address", "source"],
        [latest_first, F.desc("is_deleted"), curated_first, *_LABEL_COLUMNS],
    )
    current_labels = first_per_key(
        latest_edits.filter(~F.col("is_deleted")),
        ["address"],
        [curated_first, latest_first, "source"],
    )
    return current_labels.select(
        "address", *_LABEL_COLUMNS, "source", "modified_timestamp"
    )


def propagate_creator_labels(
    labels: DataFrame, contract_creations: DataFrame
) -> DataFrame:
    """Propagate each creator's label, except ``address_name``, to the unlabelled contracts it created."""
    labels = materialize_if_large(labels)
    creator_labels = labels.withColumnRenamed("address", "inherited_from").drop(
        "address_name"
    )
    contracts = materialize_if_large(
        contract_creations.select(
            "address", F.col("creator_address").alias("inherited_from")
        )
    )
    inherited_labels = join_lookup(
        contracts, creator_labels, ["inherited_from"], "inner"
    ).join(labels, "address", "left_anti")
    return labels.unionByName(inherited_labels, allowMissingColumns=True)


def address_labels(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the home chain's address labels from the shared ``label_store``."""
    sources = Sources(spark, source_dir)
    current_labels = get_current_labels(
        sources.read("label_store"), settings.home_chain
    )
    labels = propagate_creator_labels(
        current_labels, extract_contract_creations(TRACES.read(sources))
    )
    return save_table(labels, output_dir, "address_labels", ADDRESS_LAYOUT)
