"""Iterative graph algorithms built from joins and aggregations over ``source``/``target`` edges.

Each algorithm runs to convergence rather than for a fixed number of iterations. Intermediate state is written to
shared storage, so recovering from executor loss is cheap. A node's neighbours are never collected in one place.
"""

from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.operators.joins import Salt, join_lookup
from spanledger.operators.sizing import materialize_if_large
from spanledger.session import with_settings
from spanledger.sources.workspace import (
    checkpoint,
    scratch_folder,
    stage,
    create_staging_dir,
)

# Lineage grows with each iteration, so the state is materialized at this interval to truncate it.
ITERATIONS_PER_CHECKPOINT = 6

# With adaptive query execution enabled, a checkpoint loses its partitioning and sort order metadata.
_PRESERVE_PARTITIONING_CONF = {"spark.sql.adaptive.enabled": "false"}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with an arbitrary ``component`` label shared by all nodes in its connected component.

    Edges are treated as undirected. A self-loop or an edge to null only adds the node to the graph.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node points to the
    node with the lowest hash among itself and its neighbours, then takes the label found by following three
    pointers. Nodes with the same label are merged. The graph shrinks by a constant factor regardless of topology,
    so even a long path needs only O(log n) iterations.
    """
    result_dir = create_staging_dir(edges.sparkSession)
    with scratch_folder(edges.sparkSession):
        graph = stage(_to_undirected(edges))
        label_mappings = []
        while not label_mappings or not graph.isEmpty():
            parents = stage(_find_min_neighbours(graph, seed=len(label_mappings)))
            labels = materialize_if_large(
                _relabel_nodes(
                    _relabel_nodes(parents, "component", parents), "component", parents
                )
            )
            merged = _relabel_nodes(
                _relabel_nodes(_drop_self_loops(graph), "source", labels),
                "target",
                labels,
                like=graph,
            )
            graph = stage(_to_undirected(_drop_self_loops(merged)))
            label_mappings.append(labels)
        # Later mappings are smaller, so composing them in reverse keeps all but one of the joins small.
        components = label_mappings.pop()
        while label_mappings:
            components = _relabel_nodes(label_mappings.pop(), "component", components)
        return stage(components.dropna(subset="node"), result_dir)


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter("source != target")


def _find_min_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
            F.col(endpoint).alias("name"),
        )

    min_endpoint = F.least(build_sort_key("source"), build_sort_key("target"))
    candidates = graph.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_endpoint.alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    joined = join_lookup(df, labels.toDF(column, "_name"), [column], like=like)
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its ``score``, ``in_degree`` and ``out_degree``.

    ``edges`` must have one row per ordered pair, with a positive ``weight``. Scores sum to 1, and dangling nodes
    (those with no outgoing edges) distribute their score uniformly. Every score has a relative error of at most
    ``tolerance``.

    Each node starts with one unit of rank mass and propagates its residual (the mass received in the previous
    iteration), scaled by ``damping``. Its score is proportional to its accumulated mass. Once no residual exceeds
    t, the mass a node has yet to receive is at most t times its final total, so the error bound holds per node.
    """
    result_dir = create_staging_dir(edges.sparkSession)
    with scratch_folder(edges.sparkSession):
        edges = stage(edges)
        nodes = stage(_compute_degrees(edges))
        sources = nodes.filter("out_degree > 0").select(
            F.col("node").alias("source"), "out_weight"
        )
        damped_weight = (damping * F.col("weight") / F.col("out_weight")).alias("share")
        links = stage(
            join_lookup(edges, sources, ["source"], "inner").select(
                "source", "target", damped_weight
            )
        )

        # Dangling nodes cannot affect other nodes, so their scores are computed only at the end.
        source_mass = _propagate_scores(
            links, sources.select("source"), damping, tolerance / (1 + tolerance)
        )
        contributions = join_lookup(links, source_mass, ["source"], "inner").groupBy(
            F.col("target").alias("node")
        )
        inflow = contributions.agg(
            F.sum(F.col("held") * F.col("share")).alias("inflow")
        )
        totals = stage(
            nodes.join(inflow, "node", "left").withColumn(
                "held", 1 + F.zeroifnull("inflow")
            ),
            result_dir,
        )
    total_mass = totals.agg(F.sum("held")).first()[0]
    return totals.select(
        "node", (F.col("held") / total_mass).alias("score"), "in_degree", "out_degree"
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    outgoing = edges.select(F.col("source").alias("node"), "weight")
    endpoints = outgoing.unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.count_if(F.col("weight").isNull()).alias("in_degree"),
        F.count("weight").alias("out_degree"),
        F.sum("weight").alias("out_weight"),
    )


def _propagate_scores(
    links: DataFrame, sources: DataFrame, damping: float, threshold: float
) -> DataFrame:
    """Propagate rank mass among ``sources`` until no residual exceeds ``threshold``, accumulating it in ``held``."""
    internal_links = join_lookup(links, sources.toDF("target"), ["target"], "left_semi")
    # A self-loop with a null share carries each node's total forward, which saves a join per iteration.
    graph = stage(
        internal_links.unionByName(
            sources.withColumn("target", F.col("source")), allowMissingColumns=True
        )
    )
    salt = Salt(graph, ["source"])
    # Spark infers this filter for all iterations but the last. Making it explicit lets them all reuse one shuffle.
    salted_links = salt.deal(graph.filter(F.col("target").isNotNull()))
    residual = F.zeroifnull(F.sum(F.col("fresh") * F.col("share")))
    prev_mass = F.sum(F.when(F.col("share").isNull(), F.col("held")))
    target = F.col("target").alias("source")
    aggs = [(prev_mass + residual).alias("held"), residual.alias("fresh")]

    state = sources.withColumns({"held": F.lit(1.0), "fresh": F.lit(1.0)})
    max_residual = 1.0
    while max_residual > threshold:
        prev_state = state
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            # A sort-merge join preserves the previous iteration's partitioning.
            contributions = salted_links.join(
                salt.copy(state).hint("merge"), ["source", *salt.columns]
            )
            state = contributions.groupBy(target).agg(*aggs)
        state, max_residual = _extrapolate_scores(
            prev_state, state, damping**ITERATIONS_PER_CHECKPOINT
        )
    return state


def _extrapolate_scores(
    prev_state: DataFrame, state: DataFrame, decay: float
) -> tuple[DataFrame, float]:
    """Return the staged state for the next iteration and its maximum absolute residual.

    Residual mass trapped in closed cycles shrinks by exactly ``decay`` between states, so its limit can be
    extrapolated (Haveliwala et al., 2003). Extrapolation is applied only if it reduces the maximum residual.
    """

    def extrapolate(name: str) -> Column:
        return (F.col(name) - decay * F.col(f"{name}_before")) / (1 - decay)

    joined = stage(
        state.join(prev_state.toDF("source", "held_before", "fresh_before"), "source")
    )
    current_max, extrapolated_max = joined.agg(
        *(F.zeroifnull(F.max(F.abs(c))) for c in ("fresh", extrapolate("fresh")))
    ).first()
    if extrapolated_max < current_max:
        joined = joined.withColumns(
            {"held": extrapolate("held"), "fresh": extrapolate("fresh")}
        )
    return joined.select(*state.columns), min(current_max, extrapolated_max)


def find_temporally_reachable(edges: DataFrame, origin: str) -> DataFrame:
    """Return each ``node`` reachable from ``origin`` by a path whose edge timestamps (``at``) are non-decreasing.

    ``first_reached`` is the earliest arrival time and ``hops`` is the minimum number of edges in any such path.

    Iteration n expands only the nodes whose arrival time improved in iteration n - 1. An earlier arrival never rules
    out an edge, so this finds the earliest arrival over all paths of up to n edges. Edges are partitioned and sorted
    by source once, so each iteration shuffles only the reached nodes, and one Spark job runs several iterations.
    """
    spark = edges.sparkSession
    result_dir = create_staging_dir(edges.sparkSession)
    with scratch_folder(spark):
        graph = stage(
            _drop_self_loops(edges).filter(F.col("target") != origin).distinct()
        )
        graph = with_settings(graph, _PRESERVE_PARTITIONING_CONF)
        salt = Salt(graph, ["source"])
        keys = ["source", *salt.columns]
        edges_by_source = checkpoint(
            salt.deal(graph).repartition(*keys).sortWithinPartitions(*keys)
        )

        first_hop = (
            graph.filter(F.col("source") == origin)
            .groupBy("target")
            .agg(F.min("at"), F.lit(1), F.lit(True))
        )
        state, hop_counter = stage(
            first_hop.toDF("source", "since", "hops", "fresh")
        ), count(2)
        while state.agg(F.max("fresh")).first()[0]:
            for hops in islice(hop_counter, ITERATIONS_PER_CHECKPOINT):
                state = _expand_frontier(
                    salt.copy(state).join(edges_by_source.hint("merge"), keys, "left"),
                    hops,
                )
            state = stage(state)
        reached = state.drop("fresh").toDF("node", "first_reached", "hops")
        reached.write.parquet(path := f"{result_dir}/reached")
        return spark.read.schema(reached.schema).parquet(path)


def _expand_frontier(joined: DataFrame, hops: int) -> DataFrame:
    """Compute the next state from reached nodes joined to their edges. ``fresh`` flags new or earlier arrivals."""
    current = F.struct("source", "since", "hops", F.lit(False).alias("fresh"))
    next_hop = F.struct("target", "at", F.lit(hops), F.lit(True)).cast(
        joined.select(current).dtypes[0][1]
    )
    can_traverse = F.col("fresh") & (F.col("at") >= F.col("since"))
    candidates = joined.select(
        F.inline(
            F.when(can_traverse, F.array(current, next_hop)).otherwise(F.array(current))
        )
    )
    prev_arrival = F.min(F.when(~F.col("fresh"), F.col("since")))
    is_improved = ~F.min("since").eqNullSafe(prev_arrival)
    aggs = (
        F.min("since").alias("since"),
        F.min("hops").alias("hops"),
        is_improved.alias("fresh"),
    )
    return candidates.groupBy("source").agg(*aggs)
