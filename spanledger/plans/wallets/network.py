"""Wallet graph in which each transfer is an edge from its sender to its receiver on the destination chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.hexadecimal import is_wallet_address
from spanledger.operators.graph import (
    connected_components,
    page_rank,
    find_temporally_reachable,
)
from spanledger.operators.joins import join_lookup
from spanledger.settings import WATCHED_WALLET
from spanledger.sources.catalog import Sources

_EDGE_COLUMNS = {"source": "sender", "target": "destination_chain_receiver"}


def _select_edges(activity: DataFrame) -> DataFrame:
    endpoints = (
        F.lower(column).alias(endpoint) for endpoint, column in _EDGE_COLUMNS.items()
    )
    return activity.select(*endpoints, F.col("block_timestamp").alias("at"), "_id")


def build_wallet_edges(activity: DataFrame) -> DataFrame:
    """Build edges between valid, lowercased wallet addresses, excluding self-loops."""
    source, target = map(F.col, _EDGE_COLUMNS)
    return _select_edges(activity).filter(
        (source != target) & is_wallet_address(source) & is_wallet_address(target)
    )


def find_wallet_clusters(activity: DataFrame) -> DataFrame:
    """Label each valid address with its connected component's lowest address and size, including singletons."""
    edges = _select_edges(activity).select(
        *(
            F.when(is_wallet_address(F.col(endpoint)), F.col(endpoint)).alias(endpoint)
            for endpoint in _EDGE_COLUMNS
        )
    )
    components = connected_components(edges)
    cluster_stats = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    labelled_nodes = join_lookup(components, cluster_stats, ["component"], "inner")
    return labelled_nodes.select(
        F.col("node").alias("address"), "cluster_id", "cluster_size"
    )


def wallet_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster addresses that are directly or transitively connected by transfers."""
    return find_wallet_clusters(Sources(spark, source_dir).read("bridge_activity"))


def wallet_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank addresses by PageRank, weighting each edge by its transfer count."""
    edges = build_wallet_edges(Sources(spark, source_dir).read("bridge_activity"))
    weighted_edges = edges.groupBy(*_EDGE_COLUMNS).agg(
        F.count_distinct("_id").alias("weight")
    )
    return page_rank(weighted_edges).withColumnRenamed("node", "address")


def fund_trace_hops(
    spark: SparkSession, source_dir: str, *, wallet: str = WATCHED_WALLET
) -> DataFrame:
    """Trace where a wallet's funds could have gone, following transfers forward in time with no hop limit."""
    edges = (
        build_wallet_edges(Sources(spark, source_dir).read("bridge_activity"))
        .drop("_id")
        .dropna(subset="at")
    )
    return find_temporally_reachable(edges, wallet.lower()).withColumnRenamed(
        "node", "address"
    )
