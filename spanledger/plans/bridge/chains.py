"""Match destination chains against the external chain directory and the manually maintained alias list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.operators.joins import join_lookup
from spanledger.plans.bridge.feeds import DELIVERY_KEY, union_feeds
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.schemas import SCHEMAS
from spanledger.sources.table import save_table
from spanledger.sources.text import read_csv, write_csv
from spanledger.sources.workspace import scratch_folder

# These protocols use their own chain numbering, so a match with a directory id is coincidental.
VERSIONS_WITH_CUSTOM_CHAIN_IDS = ("layerzero-v2", "stargate-v2")


def match_directory(deliveries: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join deliveries to directory entries on chain id or case-insensitive name, with one row per match.

    Adds ``directory_id``, ``directory_chain`` and ``matched_by``. An unmatched delivery appears once.

    An "id or name" join condition would force a nested loop join. Instead, each delivery looks up the few
    entries for its id and for its name with equi-joins, in one pass.
    """

    def collect_entries_by(join_key: Column, match_type: str) -> DataFrame:
        entry = F.expr(
            f"struct(chain_id AS directory_id, chain AS directory_chain, '{match_type}' AS matched_by)"
        )
        return directory.groupBy(join_key).agg(
            F.collect_list(entry).alias(f"_by_{match_type}")
        )

    by_id = collect_entries_by(
        F.col("chain_id").cast("string").alias("destination_chain_id"), "id"
    )
    by_name = collect_entries_by(F.lower("chain").alias("_name"), "name")
    df = deliveries.withColumn("_name", F.lower("destination_chain"))
    df = join_lookup(
        join_lookup(df, by_id, ["destination_chain_id"]), by_name, ["_name"]
    )
    matches = df.select(
        "*",
        F.inline_outer(
            F.coalesce(F.concat("_by_id", "_by_name"), "_by_id", "_by_name")
        ),
    )

    is_id_match = F.col("directory_id").cast("string") == F.col("destination_chain_id")
    is_id_and_name_match = (
        is_id_match & (F.lower("directory_chain") == F.col("_name"))
    ).eqNullSafe(True)
    # An entry that matches on both id and name appears twice, so keep only its id match.
    deduplicated = matches.filter(~is_id_and_name_match | (F.col("matched_by") == "id"))
    matched_by = F.coalesce(
        F.when(is_id_and_name_match, "both"), "matched_by", F.lit("none")
    )
    return deduplicated.withColumn("matched_by", matched_by).drop(
        "_name", "_by_id", "_by_name"
    )


def resolve_destinations(deliveries: DataFrame, directory: DataFrame) -> DataFrame:
    """Replace the feed's chain id and name with those from ``match_directory``, and lowercase the name.

    Unmatched deliveries and protocols with custom chain ids keep the feed's destination.
    """
    has_custom_chain_ids = F.concat("platform", F.lit("-"), "version").isin(
        *VERSIONS_WITH_CUSTOM_CHAIN_IDS
    )

    def resolve_column(feed_column: str, directory_column: str) -> Column:
        return F.when(has_custom_chain_ids, F.col(feed_column)).otherwise(
            F.coalesce(F.col(directory_column).cast("string"), feed_column)
        )

    return match_directory(deliveries, directory).withColumns(
        {
            "destination_chain_id": resolve_column(
                "destination_chain_id", "directory_id"
            ),
            "destination_chain": F.lower(
                resolve_column("destination_chain", "directory_chain")
            ),
        }
    )


def standardize_chain_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map ``destination_chain`` to its standard name, taking the minimum if there are several to avoid join fan-out."""
    by_variation = aliases.groupBy(F.col("variation").alias("destination_chain"))
    joined = join_lookup(
        df,
        by_variation.agg(F.min("standardized_name").alias("_standard")),
        ["destination_chain"],
    )
    return joined.withColumn(
        "destination_chain", F.coalesce("_standard", "destination_chain")
    ).drop("_standard")


def load_aliases(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the alias list from a CSV file into the ``chain_aliases`` table, and return its rows."""
    return save_table(
        read_csv(spark, csv_path, SCHEMAS["chain_aliases"]),
        output_dir,
        "chain_aliases",
        Layout(),
    )


def classify_aliases(aliases: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each alias's validation ``status`` and the number of ``stored_rows`` it applies to."""
    variation_counts = aliases.groupBy("variation").agg(F.count("*").alias("listings"))
    usage_counts = stored.groupBy(F.col("destination_chain").alias("variation")).agg(
        F.count("*").alias("stored_rows")
    )
    status = (
        F.when(
            F.col("variation").isNull() | F.col("standardized_name").isNull(), "blank"
        )
        .when(F.col("listings") > 1, "repeated")
        .when(F.col("variation") != F.lower("variation"), "unreachable")
        .otherwise("ok")
    )
    joined = aliases.join(variation_counts, "variation", "left").join(
        usage_counts, "variation", "left"
    )
    return joined.select(
        *aliases.columns,
        status.alias("status"),
        F.zeroifnull("stored_rows").alias("stored_rows"),
    )


def find_unmapped_destinations(
    deliveries: DataFrame, directory: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each lowercased destination name in neither the directory nor the aliases, with its most common chain id."""
    directory_names = directory.select(F.lower("chain").alias("chain_name"))
    known_names = directory_names.union(
        aliases.filter(F.col("standardized_name").isNotNull()).select("variation")
    )
    destinations = deliveries.filter(F.col("destination_chain").isNotNull()).select(
        F.lower("destination_chain").alias("chain_name"),
        "destination_chain_id",
        "_id",
        "_inserted_timestamp",
    )
    unmapped = join_lookup(destinations, known_names, ["chain_name"], "left_anti")
    group_keys = ["chain_name", "destination_chain_id"]
    counts = unmapped.groupingSets([group_keys, ["chain_name"]], *group_keys).agg(
        F.count_distinct("_id").alias("transfers"),
        F.min("_inserted_timestamp").alias("first_loaded"),
        F.max("_inserted_timestamp").alias("last_loaded"),
    )
    chain_id = F.col("destination_chain_id")
    frequency_order = F.when(
        chain_id.isNotNull(), F.struct(-F.col("transfers"), chain_id)
    )
    # A name's subtotal row covers all its ids, so it has the largest count and the widest time range.
    return counts.groupBy("chain_name").agg(
        F.max("transfers").alias("transfers"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
        F.min_by(chain_id, frequency_order).alias("likely_id"),
    )


def chain_directory_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all directory matches for each delivery, with the resolved destination."""
    sources = Sources(spark, source_dir)
    destination_columns = ("destination_chain_id", "destination_chain")
    deliveries = (
        union_feeds(sources.read)
        .select(*DELIVERY_KEY, "platform", "version", *destination_columns)
        .distinct()
    )
    resolved = resolve_destinations(deliveries, sources.read("chain_directory"))
    return resolved.select(
        *DELIVERY_KEY,
        "matched_by",
        "directory_id",
        "directory_chain",
        *destination_columns,
    )


def chain_alias_seed_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the alias list from a CSV file and flag entries that would duplicate or miss rows in the public view.

    The status is "blank" for a missing value, "repeated" for a duplicate variation, and "unreachable" for one
    containing uppercase, since stored names are lowercase. Without a ``csv_path``, the file is exported from the
    current alias table.
    """
    sources = Sources(spark, source_dir)
    with scratch_folder(spark) as scratch_dir:
        if csv_path is None:
            csv_path = f"{scratch_dir}/chain_aliases"
            write_csv(sources.read("chain_aliases"), csv_path)
        aliases = load_aliases(spark, csv_path, output_dir)
    return classify_aliases(aliases, sources.read("bridge_activity"))


def unmapped_chain_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the destination names in the feeds that still need an alias."""
    read = Sources(spark, source_dir).read
    return find_unmapped_destinations(
        union_feeds(read), read("chain_directory"), read("chain_aliases")
    )
