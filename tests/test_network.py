"""Validate the graph jobs against brute-force Python implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from spanledger.functions.time import HOUR
from spanledger.plans.wallets.network import (
    fund_trace_hops,
    wallet_clusters,
    wallet_rank,
)
from spanledger.settings import WATCHED_WALLET
from tests.comparison import run_sql
from tests.rows import address, utc_time, make_stored_row, values, write_sources


def query_wallet_edges(source_dir):
    address_exprs = (
        f"nullif(regexp_extract(lower({column}), '^0x([0-9a-f]{{40}}|[0-9a-f]{{64}})$'), '')"
        for column in ("sender", "destination_chain_receiver")
    )
    result = run_sql(
        source_dir,
        f"SELECT {', '.join(address_exprs)}, block_timestamp, _id FROM bridge_activity",
    )
    return [tuple(row.values()) for row in result.to_pylist()]


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a graph with a hub, a long path, cycles of different lengths, and a detour faster than the direct edge."""
    hub = [(address(1), address(n), 0) for n in range(200, 320)]
    hub += [(address(n), address(1), 0) for n in range(300, 360)] + [
        (WATCHED_WALLET, address(1), 0)
    ]
    hub += [(address(n), address(n + 200), 0) for n in range(200, 320)]
    path = [
        (address(source), address(target), 0)
        for source, target in pairwise(range(1000, 1200))
    ]
    cycles = [
        (address(10 * size + n), address(10 * size + (n + 1) % size), 0)
        for size in (2, 5)
        for n in range(size)
    ]
    a, b, c, d = map(address, range(0xA1, 0xA5))
    detour = [
        (WATCHED_WALLET, b, 9),
        (WATCHED_WALLET, a, 1),
        (a, b, 1),
        (b, c, 5),
        (c, d, 4),
        (c, WATCHED_WALLET, 6),
    ]
    corner_cases = [
        (d, d, 0),
        (address(7), address(7), 0),
        (address(8), "junk", 0),
        (None, address(9), 0),
        (c.upper(), a, 7),
    ]
    rows = [
        make_stored_row(
            str(n),
            sender=source,
            destination_chain_receiver=target,
            block_timestamp=utc_time("10") + hour * HOUR,
        )
        for n, (source, target, hour) in enumerate(
            hub + path + cycles + detour + corner_cases
        )
    ]
    return write_sources(tmp_path_factory.mktemp("shapes"), bridge_activity=rows)


@pytest.fixture(
    params=[
        "spark sample_dir",
        "spark_at_scale shapes_dir",
        "spark awkward_dir",
        "spark empty_dir",
    ]
)
def case(request):
    """Return a Spark session and a source directory."""
    return [request.getfixturevalue(name) for name in request.param.split()]


def test_wallet_clusters_match_connected_components(case):
    clusters = {}
    for source, target, *_ in query_wallet_edges(case[1]):
        merged = set().union(
            *(clusters.get(node, {node}) for node in (source, target) if node)
        )
        clusters |= dict.fromkeys(merged, merged)
    assert values(wallet_clusters(*case)) == sorted(
        (node, min(members), len(members)) for node, members in clusters.items()
    )


def test_wallet_rank_matches_exact_pagerank(case):
    transfers = {
        (source, target, row_id)
        for source, target, _, row_id in query_wallet_edges(case[1])
    }
    weights = Counter(
        (source, target)
        for source, target, _ in transfers
        if source and target and source != target
    )
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    degrees = list(
        zip(
            nodes, (adjacency > 0).sum(axis=1), (adjacency > 0).sum(axis=0), strict=True
        )
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15),
    ) / len(nodes)

    ranks_df = wallet_rank(*case)
    assert values(ranks_df, "address", "in_degree", "out_degree") == degrees
    assert [
        score for _, score in values(ranks_df, "address", "score")
    ] == pytest.approx(list(expected), rel=1e-3)


def test_fund_trace_matches_temporal_bfs(case):
    out_edges = defaultdict(set)
    for source, target, ts, _ in query_wallet_edges(case[1]):
        if source and target and ts:
            out_edges[source].add((target, ts))
    hop_counts, frontier, hops = {}, out_edges[WATCHED_WALLET], 1
    while frontier:
        hop_counts |= dict.fromkeys(frontier, hops)
        successors = {
            (target, ts)
            for node, arrival_ts in frontier
            for target, ts in out_edges[node]
            if ts >= arrival_ts
        }
        frontier, hops = successors - hop_counts.keys(), hops + 1
    arrivals_by_node = defaultdict(list)
    for (node, ts), hops in hop_counts.items():
        arrivals_by_node[node].append((ts, hops))
    arrivals_by_node.pop(WATCHED_WALLET, None)
    expected = sorted(
        (node, *map(min, zip(*arrivals, strict=True)))
        for node, arrivals in arrivals_by_node.items()
    )
    assert values(fund_trace_hops(*case)) == expected
