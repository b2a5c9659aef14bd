"""Chat formatting for email and forum threads: infer the reply structure from quotations, then strip them.

Quoted and unquoted text are both split into lines and sentences, normalised and hashed. Joining on the hashes within
a conversation finds the source of a quoted passage, even if it was truncated or rewrapped.
"""

import re
import unicodedata
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.llm.batches import map_texts
from spanledger.llm.documents import text_or_empty
from spanledger.llm.reply_order import depth_first_positions
from spanledger.operators.cumulative import running_total
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.sources.workspace import stage

MESSAGES_PER_PART = 256

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|schrieb\b.{0,80}|a écrit|escribió) ?:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?。！？](?:\s|$)|\n\s*\n")
_WORD_PATTERN = re.compile(r"\w+")

_EXCERPTS_TYPE = pa.list_(pa.struct({"hash": pa.int64(), "words": pa.int32()}))
_PASSAGE_TYPE = pa.struct({"depth": pa.int32(), "excerpts": _EXCERPTS_TYPE})
_PARSED_MESSAGE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "hashes": pa.list_(pa.int64()),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)
_NODE_KEYS = ["thread", "number"]


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Split a message into its unquoted text and its quoted passages, each with its depth (number of ``>`` markers).

    An attribution line such as "Kim wrote:" before a quotation is dropped. In a code fence, ``>`` is literal text.
    """
    lines, in_fence = [], False
    for line in text.split("\n"):
        prefix = "" if in_fence else _QUOTE_PREFIX_PATTERN.match(line)[0]
        in_fence ^= line.lstrip().startswith("```") and line.count("```") == 1
        lines.append((prefix.count(">"), line[len(prefix) :]))

    blocks = [
        (depth, "\n".join(line for _, line in group))
        for depth, group in groupby(lines, itemgetter(0))
    ]
    passages = []
    for (depth, passage), (next_depth, _) in zip(blocks, [*blocks[1:], (0, "")]):
        body, _, last_line = passage.rstrip().rpartition("\n")
        passage = (
            body
            if next_depth > depth and _ATTRIBUTION_PATTERN.search(last_line)
            else passage
        )
        if passage.strip():
            passages.append((depth, passage.lstrip("\r\n").rstrip()))
    return "\n\n".join(passage for depth, passage in passages if not depth), [
        entry for entry in passages if entry[0]
    ]


def excerpt_hashes(passage: str) -> dict[int, int]:
    """Map the hash of each line and sentence to its word count, ignoring case, punctuation and whitespace."""
    normalised = unicodedata.normalize("NFKC", passage).casefold()
    excerpts = filter(
        None,
        map(
            _WORD_PATTERN.findall,
            [*normalised.split("\n"), *_SENTENCE_END_PATTERN.split(normalised)],
        ),
    )
    return {
        xxhash.xxh3_64_intdigest(" ".join(words).encode()) >> 1: len(words)
        for words in excerpts
    }


def _parse_messages(texts: list[str]) -> list[tuple]:
    return [
        (
            body,
            list(excerpt_hashes(body)),
            [
                (depth, list(excerpt_hashes(passage).items()))
                for depth, passage in quotes
            ],
        )
        for body, quotes in map(split_quotes, texts)
    ]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Compute the reply order of each conversation's ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns those columns, with quotations stripped from the text, plus:

    - ``number``: the 1-based message number, ordered by turn with nulls last. Ties are broken by role and text hash.
    - ``quotes``: the ``depth`` and ``source`` message number of each quoted passage. The source is the earlier message
      where most of the passage first appeared (the later one on a tie), or null if nothing matches.
    - ``parent``: the number of the message being replied to. This is the latest source at the shallowest depth,
      falling back to the previous message. It is null for the first message.
    - ``position``: the 1-based position in a depth-first traversal of the reply tree.

    Null text is treated as empty, and quote-only messages are kept with empty text. Rows are deduplicated. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    parsed = _number_messages(messages).withColumn(
        "text", map_texts(_parse_messages, _PARSED_MESSAGE_TYPE, "text")
    )
    numbered = stage(parsed.select(*_NODE_KEYS, "place.turn", "place.role", "text.*"))
    reply_to = F.min(
        F.when(
            F.col("source").isNotNull(), F.struct("depth", -F.col("source"), "source")
        )
    )["source"]
    message_quotes = (
        _find_quote_sources(numbered)
        .groupBy(*_NODE_KEYS)
        .agg(
            reply_to.alias("answered"),
            F.sort_array(F.collect_list(F.struct("passage", "depth", "source"))).alias(
                "quotes"
            ),
        )
    )
    parent = F.coalesce("answered", F.nullifzero(F.col("number") - 1))
    links = stage(
        numbered.select(*_NODE_KEYS)
        .join(message_quotes, _NODE_KEYS, "left")
        .withColumn("parent", parent)
    )
    with_positions = links.join(
        depth_first_positions(links.select(*_NODE_KEYS, "parent")), _NODE_KEYS
    )
    quotes = F.transform(
        F.coalesce("quotes", F.array()), lambda quote: quote.dropFields("passage")
    ).alias("quotes")
    joined = numbered.join(with_positions, _NODE_KEYS)
    return joined.select(
        "thread.conv_id", "turn", "role", "text", "number", quotes, "parent", "position"
    )


def _number_messages(messages: DataFrame) -> DataFrame:
    sort_key = F.struct(
        F.isnull("turn"), "turn", "role", F.unhex(F.sha1(text_or_empty()))
    )
    keyed = messages.select(
        F.struct("conv_id").alias("thread"), sort_key.alias("place"), "text"
    )
    ranks = running_total(
        keyed.select("thread", "place").distinct(), ["thread"], "place", F.lit(1)
    )
    deduplicated = first_per_key(keyed, ["thread", "place"], ["text"])
    return deduplicated.join(
        ranks.select("thread", "place", F.col("running").alias("number")),
        ["thread", "place"],
    )


def _find_quote_sources(numbered: DataFrame) -> DataFrame:
    """Find each quoted passage's ``source``. Joining only to first occurrences avoids fan-out on common phrases."""
    message_hashes = numbered.select(*_NODE_KEYS, F.explode("hashes").alias("hash"))
    first_occurrences = message_hashes.groupBy("thread", "hash").agg(
        F.min("number").alias("source")
    )
    passages = numbered.select(
        *_NODE_KEYS, F.posexplode("passages").alias("passage", "quoted")
    )
    excerpts = passages.select(
        *_NODE_KEYS, "passage", "quoted.depth", F.inline_outer("quoted.excerpts")
    )
    matched = join_lookup(
        excerpts,
        first_occurrences,
        ["thread", "hash"],
        where=F.col("source") < F.col("number"),
    )
    word_counts = matched.groupBy(*_NODE_KEYS, "passage", "depth", "source").agg(
        F.sum("words").alias("words")
    )
    best_source = F.max(F.struct(F.isnotnull("source"), "words", "source"))["source"]
    return word_counts.groupBy(*_NODE_KEYS, "passage", "depth").agg(
        best_source.alias("source")
    )


def format_conversations(
    linked: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Format ``link_quotations`` output as training examples: ``conv_id``, ``part``, ``messages`` and ``text``.

    Long conversations are split into parts, numbered from 0, to bound row size. ``messages`` lists each message's
    ``turn``, ``role``, ``number`` and ``parent`` in reply order. ``text`` is the part in ChatML, with "unknown" for
    a null role. ChatML markers inside a message are escaped with a space so that it cannot inject a turn.
    """

    def escape_markers(column: str, default: str = "") -> Column:
        return F.regexp_replace(
            F.coalesce(column, F.lit(default)), r"<\|(?=im_(start|end)\|>)", "<| "
        )

    chat = F.concat(
        F.lit("<|im_start|>"),
        escape_markers("role", "unknown"),
        F.lit("\n"),
        escape_markers("text"),
        F.lit("<|im_end|>\n"),
    )
    message = F.struct(
        "position",
        F.struct("turn", "role", "number", "parent").alias("about"),
        chat.alias("chat"),
    )
    part = F.floor((F.col("position") - 1) / messages_per_part).alias("part")
    parts = linked.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("ordered")
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        "ordered.about AS messages",
        "array_join(ordered.chat, '') AS text",
    )
