"""Parser for ARC, the web archive format that preceded WARC (Burner and Kahle, 1996).

Each record is a header line followed by the number of bytes that the header declares. The first record, the version
block, determines which of the two header layouts is used.
"""

import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from spanledger.llm.archive_files import (
    parse_files,
    read_block,
    warc_sha1_digest,
    split_http,
)

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the IP address and the date.
_LEADING_FIELDS = r"(?P<url>\S.*?) (?P<ip_address>[\da-fA-F.:]+|-) (?P<date>\d{8,14}) (?P<content_type>.{0,255}?) "
_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + r"(?P<length>\d{1,18})", re.ASCII),
    2: re.compile(
        _LEADING_FIELDS
        + r"(?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ (?P<length>\d{1,18})",
        re.ASCII,
    ),
}

_FIELDS = {
    "offset": pa.int64(),
    "version": pa.int32(),
    **dict.fromkeys(
        ("url", "ip_address", "date", "content_type", "status", "checksum", "location"),
        pa.string(),
    ),
    "http_head": pa.binary(),
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "problem": pa.string(),
}

TRUNCATED_ERROR = "shorter than declared"


def parse_arc(archives: DataFrame, leave_out: Sequence[str] = ()) -> DataFrame:
    """Parse the ARC files in ``archives`` (``path``, ``content``) into one row per record, including version blocks.

    Each row has the ``path``, the ``offset`` in the uncompressed file, the ``version``, the header fields as strings
    ("-" becomes null), and the content as ``http_head`` and ``payload`` with ``payload_bytes`` and ``payload_digest``.

    Truncated records are flagged in ``problem``. A run of malformed header lines produces one row with a ``problem``
    and no ``url``, and parsing resumes at the next valid header. Null or empty files produce no rows.
    """
    return parse_files(
        archives,
        _iter_records,
        {name: _FIELDS[name] for name in _FIELDS if name not in leave_out},
    )


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    version, is_resyncing, next_offset = 1, False, 0
    while line := stream.readline():
        offset = next_offset
        next_offset = next_offset + len(line)
        text = line.rstrip(b"\r\n").decode(errors="backslashreplace")
        if text.startswith("filedesc://"):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(text) else 1
        if not (header := _HEADER_PATTERNS[version].fullmatch(text)):
            if text and not is_resyncing:
                is_resyncing = True
                yield {
                    "offset": offset,
                    "version": version,
                    "problem": "unreadable header",
                }
            continue
        block = read_block(stream, int(header["length"]))
        is_resyncing = False
        next_offset = next_offset + len(block)
        http_head, payload = split_http(block)
        yield {
            **{
                name: value
                for name, value in header.groupdict().items()
                if value != "-" or name == "url"
            },
            "offset": offset,
            "version": version,
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": warc_sha1_digest(payload),
            "problem": TRUNCATED_ERROR if len(block) < int(header["length"]) else None,
        }
