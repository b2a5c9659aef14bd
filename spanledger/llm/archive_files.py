"""Shared helpers for ARC and WARC files: per-record gzip compression, HTTP messages and SHA-1 digests.

All I/O goes through Spark, so any file system it supports works and retried tasks leave no partial files.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from spanledger.llm.batches import batch_by_size
from spanledger.sources import files

TARGET_FILE_BYTES = 64 * 2**20
GZIP_LEVEL = 3

_BATCH_BYTES = 2 * 2**20
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each file in a folder. A task holds one file at a time, up to 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_files(
    archives: DataFrame,
    records: Callable[[BinaryIO], Iterator[dict]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Parse each plain or gzipped file with ``records``, returning ``path`` and the given ``fields`` per record.

    If decompression fails, a final row for that file reports the error in ``problem``.
    """
    schema = pa.schema({"path": pa.string(), **fields})
    return archives.select("path", "content").mapInArrow(
        partial(_parse_partition, records, schema), from_arrow_schema(schema)
    )


def _parse_partition(
    records: Callable[[BinaryIO], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def parse_file(path: str | None, content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            for record in records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
            ):
                yield record | {"path": path}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"path": path, "problem": "damaged compression"}

    parsed_rows = (
        row
        for batch in batches
        for path, content in zip(*batch.columns)
        for row in parse_file(path.as_py(), content.as_py() or b"")
    )
    for row_batch in batch_by_size(
        parsed_rows, lambda row: 500 + len(row.get("payload", b"")), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(row_batch, schema)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks so that a corrupt declared length cannot cause a huge allocation."""
    chunks = []
    while chunk := stream.read(min(length, _BATCH_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head_end = (
        match.end() if (match := _HEADER_END_PATTERN.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]


def warc_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:`` followed by uppercase Base32."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def write_files(
    df: DataFrame,
    record: Callable[..., bytes],
    folder: str,
    extension: str,
    file_bytes: int,
) -> None:
    """Serialize each row with ``record``, gzip it separately and write files of about ``file_bytes`` to a new folder."""
    compressed = df.mapInArrow(
        partial(_compress_records, record), "value binary"
    ).selectExpr("CAST(value AS string)")
    compressed.write.option(
        "maxRecordsPerFile", max(file_bytes // _BATCH_BYTES, 1)
    ).text(folder, "none", lineSep="\0")
    for name in files.list_names(df.sparkSession, folder):
        files.move(
            df.sparkSession,
            f"{folder}/{name}",
            f"{folder}/{name.removesuffix('.txt')}{extension}",
        )


def _compress_records(
    record: Callable[..., bytes], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of concatenated gzip members, with the last byte of each batch removed.

    Spark's text writer copies bytes verbatim, but always appends a separator to each row. A gzip member ends with the
    most significant byte of its uncompressed length, which is zero below 16 MiB. The NUL separator restores that byte.
    """
    rows = (row for batch in batches for row in zip(*batch.columns))
    members = (
        gzip.compress(record(*(value.as_py() for value in row)), GZIP_LEVEL, mtime=0)
        for row in rows
    )
    for member_batch in batch_by_size(members, len, _BATCH_BYTES):
        if not member_batch[-1].endswith(b"\0"):
            member_batch.append(gzip.compress(b"", mtime=0))
        yield pa.record_batch({"value": [b"".join(member_batch)[:-1]]})
