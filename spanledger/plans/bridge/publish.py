"""Analyst-facing views of the bridge activity table.

The views use Spark SQL rather than the DataFrame API because the catalog stores view definitions as text.
"""

from pyspark.sql import DataFrame, SparkSession

from spanledger.functions.money import USD_CAP
from spanledger.sources.catalog import Sources

VIEW_NAME = "public_bridge_activity"

_VIEW_COMMENT = "Transfers that left the home chain over a bridge, valued at the token price of their hour."

# View columns in output order, mapped to their catalog comments.
COLUMN_COMMENTS = {
    "block_number": "Block that holds the transfer",
    "block_timestamp": "When that block was made",
    "origin_from_address": "Signer of the transaction",
    "origin_to_address": "Address that the transaction called",
    "origin_function_signature": "Four-byte selector of the function it called",
    "tx_hash": "Hash of the transaction",
    "event_index": "Index of the log that reported the transfer",
    "bridge_address": "Contract that emitted that log",
    "event_name": "Name of its event",
    "platform": "Bridge protocol",
    "sender": "Who gave up the tokens on the home chain",
    "receiver": "Who took them there, usually the bridge",
    "destination_chain_receiver": "Who gets them on the far chain",
    "destination_chain": "Far chain, by its standard name if it has one",
    "destination_chain_id": "Its id in the chain directory, or the number that the protocol gives it",
    "token_address": "Contract of the token",
    "token_symbol": "Symbol that the contract claims, which need not be unique",
    "amount_unadj": "Amount in the smallest unit of the token",
    "amount": "Amount in whole tokens, or as above if the decimals are unknown",
    "amount_usd": "Value in USD to the cent; null if unknown or implausible",
    "token_is_verified": "Whether the price comes from a verified listing",
    "ez_bridge_activity_id": "Identifier of the transfer, the same in all its versions",
    "inserted_timestamp": "When the row was written; 2000-01-01 if that is not known",
    "modified_timestamp": "When the row last changed; 2000-01-01 if that is not known",
}

_DEFAULT_TIMESTAMP = "TIMESTAMP '2000-01-01 00:00:00Z'"

# SQL expressions for derived columns. All other columns pass through unchanged.
_DERIVED_COLUMNS = {
    "destination_chain": "coalesce(standardized_name, destination_chain)",
    "amount_usd": f"if(amount_usd < {USD_CAP:e}, round(amount_usd, 2), NULL)",
    "ez_bridge_activity_id": "coalesce(complete_bridge_activity_id, md5(_id))",
    "inserted_timestamp": f"coalesce(inserted_timestamp, {_DEFAULT_TIMESTAMP})",
    "modified_timestamp": f"coalesce(modified_timestamp, {_DEFAULT_TIMESTAMP})",
}

_SELECT_LIST = ", ".join(
    f"{_DERIVED_COLUMNS.get(name, name)} AS {name}" for name in COLUMN_COMMENTS
)
_UTC_DATE = (
    "date_from_unix_date(CAST(floor(unix_seconds(block_timestamp) / 86400) AS int))"
)


def _build_view_definitions(
    view_name: str, stored_df: DataFrame
) -> dict[str, tuple[dict[str, str], str]]:
    """Return the column comments and SQL template for the public view and its ``block_date`` variant."""
    from_clause = "FROM {stored} LEFT JOIN {aliases} ON variation = destination_chain"
    block_date = (
        "block_date"
        if "block_date" in stored_df.columns
        else f"{_UTC_DATE} AS block_date"
    )
    by_date_comments = COLUMN_COMMENTS | {
        "block_date": "UTC date of the block; a filter on it reads only the files of those dates"
    }
    return {
        view_name: (COLUMN_COMMENTS, f"SELECT {_SELECT_LIST} {from_clause}"),
        f"{view_name}_by_date": (
            by_date_comments,
            f"SELECT {_SELECT_LIST}, {block_date} {from_clause}",
        ),
    }


def publish(stored_df: DataFrame, aliases_df: DataFrame, view_name: str) -> DataFrame:
    """Register a session-scoped temporary view and return its rows.

    The view standardizes chain names, nulls out implausible USD values and omits internal columns. Duplicate
    aliases produce duplicate rows; ``chain_alias_seed_load`` reports such aliases. A second view,
    ``<view_name>_by_date``, adds ``block_date`` for partition pruning.
    """
    spark = stored_df.sparkSession
    for name, (_, statement) in _build_view_definitions(view_name, stored_df).items():
        spark.sql(
            statement, stored=stored_df, aliases=aliases_df
        ).createOrReplaceTempView(name)
    return spark.table(view_name)


def publish_to_catalog(
    spark: SparkSession, stored_relation: str, aliases_relation: str, view_name: str
) -> DataFrame:
    """Create the same views as ``publish`` in the shared catalog, taking the tables as SQL relations.

    The views are pinned to one table version, so analysts see a load only after it is published.
    """
    for name, (columns, statement) in _build_view_definitions(
        view_name, spark.sql(f"SELECT * FROM {stored_relation}")
    ).items():
        column_ddl = ", ".join(
            f"{column} COMMENT '{comment}'" for column, comment in columns.items()
        )
        spark.sql(f"""
            CREATE OR REPLACE VIEW {name} ({column_ddl})
            COMMENT '{_VIEW_COMMENT}' TBLPROPERTIES ('subject' = 'bridges')
            AS {statement.format(stored=stored_relation, aliases=aliases_relation)}""")
    return spark.table(view_name)


def bridge_public_view(
    spark: SparkSession, source_dir: str, *, view_name: str = VIEW_NAME
) -> DataFrame:
    """Publish the activity table for analysts as a named, non-materialized view."""
    sources = Sources(spark, source_dir)
    return publish(
        sources.scan("bridge_activity"), sources.read("chain_aliases"), view_name
    )
