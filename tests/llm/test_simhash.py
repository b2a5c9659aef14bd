"""Tests for SimHash fingerprints and the Hamming index against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from spanledger.llm import queries
from spanledger.llm.hamming_index import find_hamming_links
from spanledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def partition(nodes: Iterable[int], edges: Iterable[tuple]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_close_pairs(fingerprints: Iterable[int], max_distance: int) -> list[tuple]:
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprinted_docs = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in fingerprinted_docs}
    components = partition(fingerprints, find_close_pairs(fingerprints, 3))
    docs_with_ids = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in fingerprinted_docs
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in docs_with_ids
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprinted_docs
    ]


def generate_clustered_fingerprints() -> set[int]:
    """Generate random walks of up to five bit flips per step, a dense Hamming ball, and values sharing a 48-bit prefix."""
    rng = random.Random(5)
    fingerprints = {0, 7, 2**63, 2**64 - 1} | {
        0xABCDEF0123450000 | rng.getrandbits(16) for _ in range(150)
    }
    fingerprints |= {
        0x5555AAAA3333CCCC ^ 1 << bit ^ 1 << rng.randrange(64) for bit in range(64)
    }
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    return {(fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints}


@pytest.mark.parametrize(
    ("distance", "page_entries"), [(3, 10_000), (3, 7), (0, 50), (1, 1), (4, 33)]
)
def test_index_connected_components_match_brute_force(
    spark_at_scale, distance, page_entries
):
    fingerprints = generate_clustered_fingerprints()
    links = collect_multiset(
        find_hamming_links(
            table(spark_at_scale, "fingerprint long", zip(fingerprints)),
            distance,
            page_entries,
        )
    )
    assert partition(fingerprints, links) == partition(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    fingerprints = [1 << bit for bit in range(63)]
    assert (
        find_hamming_links(
            table(spark, "fingerprint long", zip(fingerprints)), 3
        ).count()
        == len(fingerprints) - 1
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_edge_case_document_groups_match_brute_force(request, session):
    text = prose("original", 3000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (30, text),
        (31, text.upper()),
        (29, f"{text} the end"),
        (32, "two words"),
    ]
    actual = near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(request.getfixturevalue(session), rows)
        )
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected_groups(rows))
    assert {row.doc_id for row in actual if row.component_id == 29} == {29, 30, 31}


def test_dedup_keeps_smallest_id_and_preserves_columns(spark):
    text = prose("original", 3000)
    input_df = with_conflicting_columns(
        make_documents_df(
            spark, [(2, text), (1, f"{text} more"), (None, text), (None, "alone")]
        )
    )
    assert collect_multiset(drop_near_duplicates(input_df)) == collect_multiset(
        input_df.filter("doc_id = 1 OR text = 'alone'")
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_dedup_keeps_one_row_per_group_when_ids_tie(request, session):
    same_id_text = prose("original", 3000)
    null_id_text = prose("article", 3000)
    rows = [
        (1, same_id_text),
        (1, same_id_text.upper()),
        (None, null_id_text),
        (None, null_id_text.upper()),
        *[(2, "repeated")] * 30,
        (3, "x"),
    ]
    input_df = make_documents_df(request.getfixturevalue(session), rows).withColumn(
        "part", F.spark_partition_id()
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(input_df))
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (1,): 1,
        (None,): 1,
        (2,): 1,
        (3,): 1,
    }
    assert collect_multiset(deduplicated_df, *input_df.columns) <= collect_multiset(
        input_df
    )
    assert deduplicated_df.filter("doc_id = 2").first().part == 0


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(rows)
    )
    assert collect_multiset(queries.near_duplicates(spark, sample_dir)) == expected
