"""Tests that encoding deduplicated chunks matches SentencePiece encoding of the full text."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece

from spanledger.llm import pieces, queries
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=queries.piece_model_path())


@pytest.fixture(scope="module")
def model(spark):
    return pieces.broadcast_model(spark, queries.piece_model_path())


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "<s>",
        "12",
        "中",
        "😀",
        "�",
        "\0",
        "ÿ",
    ]
    return [
        "x" * 50_000,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)),
    ]


@pytest.mark.parametrize(
    ("shards", "block_bytes"), [(None, pieces.BLOCK_BYTES), (1, 1), (13, 1)]
)
def test_encode_and_decode_match_sentencepiece(
    spark, library, model, shards, block_bytes
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(generate_edge_case_texts()),
        *((n, EDGE_CASE_DOCUMENTS[5][1] * 3) for n in range(4)),
    ]
    encoded_df = pieces.encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        model,
        shards,
        block_bytes,
    )
    actual = (
        encoded_df.withColumn("decoded", pieces.decode("ids", model))
        .toArrow()
        .to_pylist()
    )
    ids_by_text = {
        text: library.encode(text or "") for text in {text for _, text in rows}
    }
    expected = Counter(
        (doc_id, tuple(ids_by_text[text]), library.decode(ids_by_text[text]))
        for doc_id, text in rows
    )
    assert (
        Counter((row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in actual)
        == expected
    )


def test_handles_null_and_empty_input(spark, model):
    encoded_df = pieces.encode_documents(
        make_documents_df(spark, [(1, None), (2, "")]), model
    )
    assert [row.ids for row in encoded_df.collect()] == [[], []]
    assert pieces.encode_documents(make_documents_df(spark, []), model).count() == 0
    assert (
        table(spark, "ids array<int>", [(None,)])
        .select(pieces.decode("ids", model))
        .first()[0]
        == ""
    )


@pytest.mark.parametrize("vocabulary", [["▁", "▁of▁the"], ["▁", "a▁"], ["▁a"]])
def test_rejects_vocabularies_that_span_word_boundaries(vocabulary):
    with pytest.raises(ValueError, match="across"):
        pieces.validate_vocabulary(vocabulary)


def test_round_trip_query_matches_sentencepiece(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = queries.read_table(spark, sample_dir, "documents").collect()
    encoded = [(row.doc_id, library.encode(row.text)) for row in rows]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert collect_multiset(queries.piece_round_trip(spark, sample_dir)) == Counter(
        expected
    )
