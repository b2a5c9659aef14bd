"""SentencePiece encoding via a lookup table of deduplicated chunks, and decoding.

SentencePiece replaces spaces with a marker. If no piece has a marker after another character, no piece crosses the
start of a *chunk*: a run of markers and the word that follows. A chunk then has the same ids in any context, and a
corpus has far fewer distinct chunks than words. Encoding takes three steps:

1. Each *block* of documents is deduplicated into distinct chunks and a *layout* that records their positions.
2. The chunks are hash-partitioned across the *shards* of a corpus-wide lookup table, which encodes each chunk once.
3. The ids are shuffled back to their block and joined to the layout by position.

A block requests even the most common word only once, which avoids shard skew. Each request or response between a block
and a shard is a single compressed row, a *message*; one row per word would shuffle several times the corpus size.
"""

import pickle
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.llm.batches import batch_by_size, slice_by_size, iter_text_slices

BLOCK_BYTES = 48 * 2**20
WORD_BOUNDARY_MARKER = "▁"

# Safe delimiters: 0xFF never occurs in UTF-8, and -1 is never a piece id.
_CHUNK_END = b"\xff"
_IDS_END = -1

# Protocol buffers merge when concatenated. This normalizer_spec has no character map, adds no dummy prefix and
# removes no whitespace, so appending it to a model leaves already normalised chunks unchanged.
_NO_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")

# Stride between a task's block ids: a prime larger than any partition id.
_BLOCK_STRIDE = 2**31 - 1

# The layout is striped evenly across the block's messages to keep partition sizes balanced.
_SHARD_MESSAGE_SCHEMA = "block long, shard int, content binary, stripe binary"


class _ChunkedDocuments(NamedTuple):
    """A batch of documents: their ids, their chunk counts, and all their chunks as UTF-8."""

    doc_ids: pa.Array
    lengths: np.ndarray
    chunks: pa.DictionaryArray


def broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a model file from a local path on the driver. Rejects models whose pieces cross chunk boundaries."""
    model = Path(path).read_bytes()
    processor = _load_processor(model)
    validate_vocabulary(processor.id_to_piece(list(range(processor.get_piece_size()))))
    return spark.sparkContext.broadcast(model)


def validate_vocabulary(pieces: list[str]) -> None:
    """Raise ``ValueError`` unless texts can be encoded chunk by chunk with these pieces."""
    if crossing := [
        piece
        for piece in pieces
        if re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
    ]:
        raise ValueError(
            f"pieces such as {crossing[0]!r} reach across a whitespace marker"
        )
    if WORD_BOUNDARY_MARKER not in pieces:
        raise ValueError(
            "the whitespace marker is not a piece, so unknown text would reach across it"
        )


def encode_documents(
    documents: DataFrame,
    model: Broadcast,
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece token ``ids`` of its text, without BOS or EOS tokens.

    Null and empty texts have no ids. Null and duplicate ``doc_id`` values are preserved, other columns are ignored,
    and empty input gives empty output. A task holds one block or one shard in memory; ``shards`` defaults to the
    number of shuffle partitions. ``with_decoded`` adds the ``decoded`` text of the ids, avoiding the second Python
    process per task that a separate ``decode`` call would need.
    """
    shards = shards or int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Sort so that a retried task builds identical blocks, even if its rows arrive in a different order.
    sorted_df = documents.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    requests_df = sorted_df.mapInArrow(
        partial(_build_shard_requests, model, shards, block_bytes),
        _SHARD_MESSAGE_SCHEMA,
    )
    responses_df = requests_df.repartitionById(shards, "shard").mapInArrow(
        partial(_encode_shard_requests, model), _SHARD_MESSAGE_SCHEMA
    )
    output_exprs = [
        "CAST(NULL AS array<int>) AS ids",
        *["CAST(NULL AS string) AS decoded"] * with_decoded,
    ]
    schema = documents.selectExpr("doc_id", *output_exprs).schema
    # Blocks are few and large, so hash partitioning would cause skew: several blocks in some tasks, none in others.
    by_block_df = responses_df.repartitionById(
        shards, (F.col("block") % shards).cast("int")
    )
    return by_block_df.sortWithinPartitions("block", "shard").mapInArrow(
        partial(_reassemble_documents, model, with_decoded), schema
    )


def decode(ids: Column | str, model: Broadcast) -> Column:
    """Decode a column of SentencePiece id arrays to text. Null decodes to an empty string."""

    def decode_batch(rows: pa.Array) -> pa.Array:
        processor = _load_processor(model.value)
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                _decode_ids(processor, rows[row_slice])
                for row_slice in slice_by_size(lengths)
            ]
        )

    return F.arrow_udf(decode_batch, "string")(ids)


def _decode_ids(
    processor: sentencepiece.SentencePieceProcessor, rows: pa.ListArray
) -> pa.Array:
    return pa.array(
        [
            processor.decode(row.values.to_numpy()) if row.is_valid else ""
            for row in rows
        ],
        pa.string(),
    )


def _load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers, byte-shuffling them first so that the high-order bytes compress well."""
    return zstandard.compress(
        values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<i4")
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _chunk_documents(
    doc_ids: pa.Array, normalised_texts: list[str]
) -> _ChunkedDocuments:
    encoded = [text.encode() for text in normalised_texts]
    data = b"".join(encoded)
    text_offsets = _lengths_to_offsets([len(text) for text in encoded])
    byte_values = np.frombuffer(data, np.uint8)
    marker = WORD_BOUNDARY_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (byte_values[:-2] == marker[0])
        & (byte_values[1:-1] == marker[1])
        & (byte_values[2:] == marker[2])
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        marker_offsets[
            np.diff(marker_offsets, prepend=marker_offsets[:1]) != len(marker)
        ]
    ] = is_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_start).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
    )
    # Copy the ids so they do not keep the whole batch of texts in memory.
    return _ChunkedDocuments(
        pa.concat_arrays([doc_ids]),
        np.diff(chunk_offsets.searchsorted(text_offsets)),
        chunks.dictionary_encode(),
    )


def _build_shard_requests(
    model: Broadcast, shards: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normalise = _load_processor(model.value).normalize
    chunked = (
        _chunk_documents(batch["doc_id"][row_slice], normalise(texts))
        for batch in batches
        for row_slice, texts in iter_text_slices(batch["text"])
    )
    for block_index, block in enumerate(
        batch_by_size(
            chunked, lambda part: sum(array.nbytes for array in part), block_bytes
        )
    ):
        payloads, layout = _shard_block(block, shards)
        block.clear()
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "block": np.full(
                    shards,
                    TaskContext.get().partitionId() + block_index * _BLOCK_STRIDE,
                ),
                "shard": np.arange(shards, dtype=np.int32),
                "content": payloads,
                "stripe": [
                    stripe.tobytes()
                    for stripe in np.array_split(
                        np.frombuffer(layout, np.uint8), shards
                    )
                ],
            }
        )


def _shard_block(
    block: list[_ChunkedDocuments], shards: int
) -> tuple[list[bytes], bytes]:
    """Deduplicate and hash-partition a block's chunks. Returns one payload per shard and the serialized layout."""
    merged = pa.concat_arrays(
        [part.chunks.dictionary for part in block]
    ).dictionary_encode()
    # Release the memory of Arrow's hash table before numpy allocates more.
    pa.default_memory_pool().release_unused()
    merged_indices = merged.indices.to_numpy()
    chunk_counts = np.bincount(
        merged_indices,
        np.concatenate([np.bincount(part.chunks.indices.to_numpy()) for part in block]),
    )
    # Give frequent chunks small codes and break ties alphabetically; both improve compression.
    frequency_table = pa.record_batch(
        {"uses": chunk_counts, "chunk": merged.dictionary}
    )
    order = pc.sort_indices(
        frequency_table, [("uses", "descending"), ("chunk", "ascending")]
    ).to_numpy()
    dictionary_offsets = _lengths_to_offsets(
        [len(part.chunks.dictionary) for part in block]
    )
    code_maps = np.split(
        np.argsort(order).astype(np.int32)[merged_indices], dictionary_offsets[1:-1]
    )
    codes = _compress_ints(
        np.concatenate(
            [
                code_map[part.chunks.indices.to_numpy()]
                for code_map, part in zip(code_maps, block)
            ]
        )
    )

    distinct_chunks = merged.dictionary.take(order).to_numpy(zero_copy_only=False)
    shard_ids = np.fromiter(map(zlib.crc32, distinct_chunks), np.int64) % shards
    chunks_by_shard = np.split(
        distinct_chunks[np.argsort(shard_ids, stable=True)],
        np.bincount(shard_ids, minlength=shards).cumsum()[:-1],
    )
    payloads = [
        zstandard.compress(_CHUNK_END.join([*chunks, b""]))
        for chunks in chunks_by_shard
    ]
    doc_ids, lengths, _ = zip(*block)
    return payloads, pickle.dumps(
        (
            pa.concat_arrays(doc_ids),
            _compress_ints(np.concatenate(lengths)),
            _compress_ints(shard_ids),
            codes,
        )
    )


def _encode_shard_requests(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the chunks in one shard's requests with their token ids, encoding only chunks not yet cached."""
    processor = _load_processor(model.value + _NO_NORMALISER)
    cache: dict[bytes, bytes] = {}

    def encode_payload(payload: pa.BinaryScalar) -> bytes:
        chunks = zstandard.decompress(payload.as_py()).split(_CHUNK_END)[:-1]
        if uncached := [chunk for chunk in chunks if chunk not in cache]:
            for chunk, ids in zip(
                uncached,
                processor.encode([chunk.decode() for chunk in uncached], num_threads=1),
            ):
                cache[chunk] = np.array([*ids, _IDS_END], "<i4").tobytes()
        return zstandard.compress(b"".join(map(cache.get, chunks)))

    for batch in batches:
        responses = pa.array(map(encode_payload, batch["content"]), pa.binary())
        yield batch.set_column(
            batch.schema.get_field_index("content"), "content", responses
        )


def _reassemble_documents(
    model: Broadcast, with_decoded: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = _load_processor(model.value)
    for _, messages in groupby(
        (message for batch in batches for message in batch.to_pylist()),
        itemgetter("block"),
    ):
        for batch in _reassemble_block(list(messages)):
            yield (
                batch.append_column("decoded", _decode_ids(processor, batch["ids"]))
                if with_decoded
                else batch
            )


def _reassemble_block(messages: list[dict]) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids from the block's layout and its encoded chunks."""
    doc_ids, *packed = pickle.loads(b"".join(message["stripe"] for message in messages))
    lengths, shard_ids, codes = map(_decompress_ints, packed)
    flat_ids = np.frombuffer(
        b"".join(zstandard.decompress(message["content"]) for message in messages),
        "<i4",
    )
    ends = np.flatnonzero(flat_ids == _IDS_END)
    lookup_table = pa.ListArray.from_arrays(
        _lengths_to_offsets(np.diff(ends, prepend=-1) - 1),
        flat_ids[flat_ids != _IDS_END],
    )
    lookup_table = lookup_table.take(np.argsort(np.argsort(shard_ids, stable=True)))

    doc_offsets = _lengths_to_offsets(lengths)
    for row_slice in slice_by_size(8 * lengths):
        starts = doc_offsets[row_slice.start : row_slice.stop + 1]
        chunk_tokens = lookup_table.take(codes[starts[0] : starts[-1]])
        ids = pa.ListArray.from_arrays(
            chunk_tokens.offsets.take(starts - starts[0]), chunk_tokens.values
        )
        yield pa.record_batch({"doc_id": doc_ids[row_slice], "ids": ids})
