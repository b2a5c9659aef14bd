"""Tests for benchmark decontamination against a brute-force sliding-window reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spanledger.llm import decontamination, queries, sql
from spanledger.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_matches_sql
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(20))


def make_benchmark_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def expected_contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    tokenized_items = [
        (item_id, words) for item_id, text in items if (words := tokenize(text))
    ]
    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, words in tokenized_items
        for start in range(max(len(words) - 12, 1))
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize(text)
        matches = [
            (item, start, len(ngram))
            for start, word in enumerate(words)
            for item, ngram in ngrams
            if word == ngram[0] and words[start : start + len(ngram)] == ngram
        ]
        hit_positions = tuple(
            sorted(
                {start + offset for _, start, size in matches for offset in range(size)}
            )
        )
        item_ids = tuple(sorted({item for item, _, _ in matches} - {None}))
        expected[
            doc_id,
            len(words),
            hit_positions,
            len(hit_positions),
            item_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return expected


def actual_contamination(spark, rows: list[tuple], items: list[tuple]) -> Counter:
    input_dfs = with_conflicting_columns(
        make_documents_df(spark, rows)
    ), with_conflicting_columns(make_benchmark_df(spark, items))
    return Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_positions),
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in find_contamination(*input_dfs).collect()
    )


def generate_two_word_corpus(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and benchmark items from a two-word vocabulary, so shingles are frequent and matches overlap."""
    rng = random.Random(seed)
    items = [
        (size, " ".join(rng.choices("ab", k=size)))
        for size in (4, 5, 6, 12, 13, 14, 40)
    ]
    return [
        (doc_id, " ".join(rng.choices("abAB", k=rng.randrange(300))))
        for doc_id in range(40)
    ], items


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_handles_edge_case_documents_and_benchmark_items(request, session):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM[:49]),
        (2, "word"),
        (3, "école İ"),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, "éCOLE École"), (None, prose("one id"))]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, BENCHMARK_ITEM.upper().replace(" ", "_\n")),
        (21, f"x {BENCHMARK_ITEM} {BENCHMARK_ITEM}"),
        *[(None, BENCHMARK_ITEM)] * 2,
    ]
    assert actual_contamination(
        request.getfixturevalue(session), rows, items
    ) == expected_contamination(rows, items)


def test_finds_overlapping_matches_of_frequent_shingles(spark):
    assert actual_contamination(
        spark, *generate_two_word_corpus(1)
    ) == expected_contamination(*generate_two_word_corpus(1))


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_shingle = decontamination._shingle
    monkeypatch.setattr(
        decontamination,
        "_shingle",
        lambda *args: F.pmod(original_shingle(*args), F.lit(3)),
    )
    assert actual_contamination(
        spark, *generate_two_word_corpus(2)
    ) == expected_contamination(*generate_two_word_corpus(2))


def test_ngram_length_and_overlap_thresholds_are_inclusive(spark):
    ngram = " ".join(BENCHMARK_ITEM.split()[:13])
    rows = [
        (1, ngram + " x" * 247),
        (2, ngram + " x" * 248),
        (3, ngram.removesuffix(" w12")),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_multiset(
        drop_contaminated(input_df, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]))
    ) == collect_multiset(input_df.filter("doc_id > 1"))


def test_handles_empty_input(spark):
    assert actual_contamination(spark, [(1, BENCHMARK_ITEM)], []) == Counter(
        [(1, 20, (), 0, (), False)]
    )
    assert actual_contamination(spark, [], [(1, BENCHMARK_ITEM)]) == Counter()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.contamination(spark, sample_dir)
    assert result_df.filter("contaminated").count() > 0
    assert_matches_sql(result_df, sample_dir, sql.CONTAMINATION)
