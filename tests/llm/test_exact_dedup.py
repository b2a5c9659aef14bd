"""Tests for exact deduplication against an in-memory reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spanledger.llm import exact_dedup, queries, sql
from spanledger.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)
from tests.comparison import assert_matches_sql
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (20, "word"),
    (21, "Word"),
    (22, "Word "),
    *((100 + n, "a third of all") for n in range(40)),
]


def expected_groups(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        for text, ids in ids_by_text.items()
    }
    return Counter(
        (member_id, keep_ids[text], len(ids), member_id == keep_ids[text])
        for text, ids in ids_by_text.items()
        for member_id in ids
    )


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 3], ids=["sha256", "colliding"]
)
@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_groups_by_text_regardless_of_hash_function(request, session, digest):
    groups_df = exact_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(request.getfixturevalue(session), ROWS)
        ),
        digest,
    )
    assert collect_multiset(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(ROWS)


def test_groups_duplicates_beyond_salted_group_limit(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SALTED_GROUPS", 1)
    groups_df = exact_duplicate_groups(make_documents_df(spark, ROWS))
    assert collect_multiset(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(ROWS)


@pytest.mark.parametrize(
    "digest",
    [F.xxhash64, lambda text: F.length(text) % 3],
    ids=["xxhash64", "colliding"],
)
def test_keeps_one_unmodified_row_per_text(spark, digest):
    rows = [(1, ""), (2, None), (3, "a"), (3, "a"), (None, "a"), (None, "b"), (4, "A")]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(input_df, digest)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_multiset(deduplicated_df) == collect_multiset(
        with_conflicting_columns(
            make_documents_df(spark, [(2, None), (3, "a"), (None, "b"), (4, "A")])
        )
    )


def test_plan_uses_partial_aggregation_and_exchange_reuse_without_udfs(
    spark, sample_dir
):
    plan = get_physical_plan(
        drop_exact_duplicates(queries.read_table(spark, sample_dir, "documents"))
    )
    assert "partial_max_by" in plan and "ReusedExchange" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir), sample_dir, sql.EXACT_DUPLICATES
    )


def test_remaining_columns_break_ties_on_id_and_text(spark):
    input_df = table(
        spark,
        "doc_id long, text string, source string",
        [(1, "same", source) for source in "bcab"],
    )
    for sort_order in (input_df.source.asc(), input_df.source.desc()):
        assert collect_multiset(
            drop_exact_duplicates(input_df.orderBy(sort_order).limit(4))
        ) == {(1, "same", "c"): 1}
