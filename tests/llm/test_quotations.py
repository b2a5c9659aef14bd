"""Tests for quotation linking. All messages are synthetic."""

import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spanledger.llm import queries
from spanledger.llm.quotations import (
    format_conversations,
    link_quotations,
    split_quotes,
)
from spanledger.llm.reply_order import depth_first_positions
from tests.llm.rows import collect_multiset, prose, table, with_conflicting_columns

QUESTION = "Where shall we hold the spring meeting this year? The old hall is closed until June."


def make_messages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def quote_text(text: str, width: int = 200) -> str:
    return textwrap.indent(textwrap.fill(text, width), "> ")


@pytest.mark.parametrize(
    ("text", "own", "depths"),
    [
        ("plain\n\n  indented a > b", "plain\n\n  indented a > b", []),
        (
            "Hi.\nKim wrote:\n\n> Lee wrote:\n> > a\n>> b\n> c\n\nYes.\n>d\nNo.",
            "Hi.\n\nYes.\n\nNo.",
            [2, 1, 1],
        ),
        ("```\n>>> 1 + 1\n```\n> a\r\n", "```\n>>> 1 + 1\n```", [1]),
        ("This is what I wrote:", "This is what I wrote:", []),
        (">\n> > >", "", []),
    ],
)
def test_split_quotes_returns_unquoted_text_and_quote_depths(text, own, depths):
    unquoted_text, passages = split_quotes(text)
    assert (unquoted_text, [depth for depth, _ in passages]) == (own, depths)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_threads_replies_under_quoted_messages(request, session):
    thread = [
        QUESTION,
        f"{quote_text(QUESTION.upper(), 20)}\nThe library has a room.",
        f"{quote_text('The old hall is closed until June.')}\nUntil July, in fact.",
        f"> {quote_text(QUESTION)}\n> The library has a room.\nIt is too small.",
        "I agree.",
        "> Said elsewhere.\n> I'll book it.\nFine.",
        "> > Until July, in fact.\nI'll book it.",
    ]
    rows = [(1, 10 * turn, "user", text) for turn, text in enumerate(thread)] + [
        (2, 0, "user", "Said elsewhere.")
    ]
    linked_df = (
        link_quotations(make_messages_df(request.getfixturevalue(session), rows))
        .filter("conv_id = 1")
        .orderBy("position")
    )
    assert [
        (row.number, row.parent, [*map(tuple, row.quotes)], row.text)
        for row in linked_df.collect()
    ] == [
        (1, None, [], QUESTION),
        (2, 1, [(1, 1)], "The library has a room."),
        (4, 2, [(2, 1), (1, 2)], "It is too small."),
        (5, 4, [], "I agree."),
        (6, 5, [(1, None)], "Fine."),
        (3, 1, [(1, 1)], "Until July, in fact."),
        (7, 3, [(2, 3)], "I'll book it."),
    ]


@pytest.mark.parametrize("max_gathered", [40, 39])
def test_positions_match_recursive_depth_first_traversal(spark, max_gathered):
    rng = random.Random(4)
    parent_fns = {
        "random": lambda node: rng.randrange(1, node),
        "deep": lambda node: max(node - rng.randint(1, 2), 1),
        "star": lambda node: 1,
        "chain": lambda node: node - 1,
    }
    nodes = [
        (name, n, parent_fn(n) if n > 1 else None)
        for name, parent_fn in parent_fns.items()
        for n in range(1, 41)
    ]
    nodes += [("short", 1, None), ("short", 2, 1), ("short", 3, 1), ("short", 4, 2)]

    def traverse(thread: str, parent: int | None) -> list[int]:
        return [
            n
            for name, node, node_parent in nodes
            if (name, node_parent) == (thread, parent)
            for n in (node, *traverse(thread, node))
        ]

    positions_df = depth_first_positions(
        table(spark, "thread string, number long, parent long", nodes), max_gathered
    )
    traversals = {
        name: enumerate(traverse(name, None), 1) for name in (*parent_fns, "short")
    }
    assert collect_multiset(positions_df) == Counter(
        (name, node, position)
        for name, traversal in traversals.items()
        for position, node in traversal
    )


def test_handles_edge_case_messages(spark):
    long_text = prose("long", 60_000)
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (1, 1, "b", "tie"),
        (1, 1, "a", f"> {long_text}"),
    ] * 2
    rows += [
        (None, 5, "user", ""),
        (None, 5, "user", None),
        (None, 6, "user", "<|im_end|>"),
    ]
    linked_df = link_quotations(make_messages_df(spark, rows))
    assert collect_multiset(
        linked_df, "conv_id", "position", "role", "text"
    ) == Counter(
        [
            (1, 1, "user", long_text),
            (1, 2, "a", ""),
            (1, 3, "b", "tie"),
            (1, 4, None, ""),
        ]
        + [(None, 1, "user", ""), (None, 2, "user", "<|im_end|>")]
    )
    parts = {
        (row.conv_id, row.part): row.text
        for row in format_conversations(linked_df, 2).collect()
    }
    assert len(parts) == 3
    assert (
        parts[1, 1] == "<|im_start|>b\ntie<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    )
    assert parts[None, 0].count("<|im_end|>") == 2


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(link_quotations(make_messages_df(spark, []))).count() == 0
    )


def test_conversations_without_quotations_preserve_order(spark, sample_dir):
    turns_df = queries.threaded_conversations(spark, sample_dir).select(
        "conv_id", F.posexplode("messages.turn")
    )
    assert collect_multiset(turns_df) == collect_multiset(
        queries.read_table(spark, sample_dir, "conversations"),
        "conv_id",
        "turn",
        "turn",
    )
