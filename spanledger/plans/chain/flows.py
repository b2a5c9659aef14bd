"""Token inflows and outflows for labelled projects, such as exchanges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.money import valid_usd_or_null, total
from spanledger.functions.time import utc_date
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.transfers import read_token_transfers
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources


def get_address_projects(label_store: DataFrame, chain: str) -> DataFrame:
    """Return the ``project_name`` for each ``address`` on ``chain``, using the latest edit from each source.

    Within a source, deletions take precedence on timestamp ties. Labels with a null project name never override
    another source's label. The remaining labels are ranked curated first, then by recency, then by name ascending.
    """
    edits = label_store.filter(F.lower("blockchain") == chain).withColumn(
        "address", F.lower("address")
    )
    edits = edits.dropna(subset="address").fillna(
        {"is_curated": False, "is_deleted": False}
    )
    latest_first = F.desc("modified_timestamp")
    curated_first = F.desc("is_curated")
    project_name = F.col("project_name")
    latest_edits = first_per_key(
        edits,
        ["address", "source"],
        [
            latest_first,
            F.desc("is_deleted"),
            project_name.isNull(),
            curated_first,
            project_name,
        ],
    )
    project_labels = latest_edits.filter(
        ~F.col("is_deleted") & project_name.isNotNull()
    )
    return first_per_key(
        project_labels, ["address"], [curated_first, latest_first, project_name]
    ).select("address", "project_name")


def compute_project_flows(transfers: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate inflow and outflow counts and USD totals per project and UTC day, excluding intra-project transfers."""
    day = utc_date("block_timestamp").alias("day")
    usd = F.col("usd")
    is_inflow = F.col("is_inflow")
    dated_transfers = transfers.dropna(subset="block_timestamp")
    labelled_transfers = projected_transfers = materialize_if_large(
        dated_transfers.select(
            day, "from_address", "to_address", valid_usd_or_null().alias("usd")
        )
    )
    for side in ("from", "to"):
        labelled_transfers = join_lookup(
            labelled_transfers,
            projects.toDF(f"{side}_address", side),
            [f"{side}_address"],
            like=projected_transfers,
        )
    exploded_sides = F.explode(
        F.create_map(F.lit(True), "to", F.lit(False), "from")
    ).alias("is_inflow", "project_name")
    flows = labelled_transfers.filter(~F.col("from").eqNullSafe(F.col("to"))).select(
        "day", "usd", exploded_sides
    )
    return (
        flows.dropna(subset="project_name")
        .groupBy("day", "project_name")
        .agg(
            F.count_if(is_inflow).alias("inflows"),
            F.count_if(~is_inflow).alias("outflows"),
            total(F.when(is_inflow, usd)).alias("inflow_usd"),
            total(F.when(~is_inflow, usd)).alias("outflow_usd"),
            F.count_if(usd.isNull()).alias("unpriced"),
        )
    )


def labeled_project_flows(
    spark: SparkSession,
    source_dir: str,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Report each labelled project's daily token inflow and outflow, excluding transfers between its own addresses."""
    sources = Sources(spark, source_dir)
    projects = materialize_if_large(
        get_address_projects(sources.read("label_store"), settings.home_chain)
    )
    return compute_project_flows(read_token_transfers(sources), projects)
