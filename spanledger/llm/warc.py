"""Convert legacy ARC archives to WARC 1.1 (ISO 28500) and parse WARC files."""

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.llm.arc import TRUNCATED_ERROR, parse_arc
from spanledger.llm.archive_files import (
    TARGET_FILE_BYTES,
    parse_files,
    read_block,
    warc_sha1_digest,
    split_http,
    write_files,
)
from spanledger.operators.joins import join_lookup
from spanledger.sources.workspace import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_UNKNOWN_TYPE = "application/octet-stream"
_CONTROL_CHARACTER_PATTERN = re.compile(r"[\x00-\x1f\x7f]")

_NAMED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_FIELDS = {
    **dict.fromkeys(_NAMED_HEADERS, pa.string()),
    "headers": pa.map_(pa.string(), pa.string()),
    "http_head": pa.binary(),
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "problem": pa.string(),
}


def convert_arc(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | str = "warc_date",
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Convert the ARC files in ``archives`` (``path``, ``content``) to ``.warc.gz`` files in a new ``output_dir``.

    Version blocks become warcinfo records, HTTP responses become response records, and other content becomes
    resource records. Record IDs are name-based UUIDs of the path, offset and payload digest, so they are stable
    across runs. Invalid dates default to 1970-01-01.

    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by
    ``precedence`` (nulls last, ties broken by path and offset) keeps its payload and the rest become revisit
    records that refer to it. A file that appears twice in the input is written twice.

    Returns the conversion log: the ``parse_arc`` rows without payloads, plus their ``record_id``. Rows with a
    ``problem`` and no ``url`` could not be converted. Empty input produces an empty directory and an empty log.
    The archives are read twice so that payloads are never staged, and are shuffled only if many are duplicates.
    """
    log = stage(_add_record_id_and_date(parse_arc(archives, leave_out=["payload"])))
    revisits = stage(_find_revisits(log, precedence, min_revisit_bytes))
    records = _add_record_id_and_date(parse_arc(archives)).filter(
        F.col("url").isNotNull()
    )
    typed = join_lookup(records, revisits, ["record_id"], like=log).withColumn(
        "record_type", _record_type()
    )
    payload = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(
        F.col("payload")
    )
    write_files(
        typed.select(_build_headers(), F.concat("http_head", payload)),
        _serialize_record,
        output_dir,
        ".warc.gz",
        file_bytes,
    )
    return log


def _uuid5_record_id(name: Column) -> Column:
    """Build a WARC record ID from a version 5 UUID (RFC 9562) in the URL namespace."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(14, 3),
        variant,
        digest.substr(18, 3),
    )
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts, digest.substr(21, 12)
    )


def _add_record_id_and_date(records: DataFrame) -> DataFrame:
    digits = F.rpad("date", 14, "0")
    fields = [
        digits.substr(1, 4),
        *(digits.substr(start, 2) for start in range(5, 15, 2)),
    ]
    is_valid_date = F.try_make_timestamp_ntz(
        *(field.cast("int") for field in fields)
    ).isNotNull()
    iso_timestamp = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return records.withColumns(
        {
            "record_id": _uuid5_record_id(
                F.concat_ws("#", "path", "offset", "payload_digest")
            ),
            "warc_date": F.when(is_valid_date, iso_timestamp).otherwise(
                "1970-01-01T00:00:00Z"
            ),
        }
    )


def _find_revisits(
    log: DataFrame, precedence: Column | str, min_bytes: int
) -> DataFrame:
    """Map the ``record_id`` of each duplicate payload to its ``original``. Only metadata is shuffled."""
    responses = log.filter("length(http_head) > 0 AND problem IS NULL").filter(
        F.col("payload_bytes") >= min_bytes
    )
    sort_key = F.struct(F.isnull(precedence), precedence, "path", "offset")
    original = F.min_by(F.struct("record_id", "url", "warc_date"), sort_key).alias(
        "original"
    )
    duplicates = (
        responses.groupBy("payload_digest")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_lookup(
        responses.select("record_id", "payload_digest"),
        duplicates,
        ["payload_digest"],
        "inner",
    )
    return (
        joined.filter("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def _record_type() -> Column:
    return (
        F.when(F.col("url").startswith("filedesc://"), "warcinfo")
        .when(F.col("original").isNotNull(), "revisit")
        .when(F.length("http_head") > 0, "response")
        .otherwise("resource")
    )


def _build_headers() -> Column:
    """Build a struct of WARC headers. Null headers are omitted on serialization."""
    is_capture = F.col("record_type") != "warcinfo"
    declared_type = F.when(
        F.col("content_type").contains("/"), F.col("content_type")
    ).otherwise(_UNKNOWN_TYPE)
    headers = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(is_capture, F.regexp_replace("url", " ", "%20")),
        "WARC-IP-Address": F.when(
            is_capture & ~F.col("ip_address").isin("0", "0.0.0.0"), F.col("ip_address")
        ),
        "WARC-Payload-Digest": F.when(is_capture, F.col("payload_digest")),
        "WARC-Truncated": F.when(F.col("problem") == TRUNCATED_ERROR, "unspecified"),
        "WARC-Profile": F.when(F.col("record_type") == "revisit", _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.regexp_replace("original.url", " ", "%20"),
        "WARC-Refers-To-Date": F.col("original.warc_date"),
        "Content-Type": F.when(F.length("http_head") > 0, _HTTP_RESPONSE).otherwise(
            declared_type
        ),
    }
    return F.struct(*(value.alias(name) for name, value in headers.items())).alias(
        "headers"
    )


def _serialize_record(headers: dict[str, str | None], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": warc_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_CONTROL_CHARACTER_PATTERN.sub('', value)}\r\n"
        for name, value in headers.items()
        if value
    ]
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), block)


def parse_warc(archives: DataFrame, leave_out: Sequence[str] = ()) -> DataFrame:
    """Parse the WARC files in ``archives`` (``path``, ``content``) into one row per record.

    The columns are ``path``, ``record_id``, ``record_type``, ``date``, ``url``, ``refers_to``, ``payload_digest``,
    ``headers`` (keyed by lowercase name), ``http_head``, ``payload`` and ``payload_bytes``. Lengths and SHA-1
    digests are validated, with any error reported in ``problem``. Null or empty files produce no rows.
    """
    return parse_files(
        archives,
        _iter_records,
        {name: _FIELDS[name] for name in _FIELDS if name not in leave_out},
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response that each revisit refers to."""
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    ).distinct()
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved = join_lookup(records.filter(is_revisit), originals, ["refers_to"])
    return resolved.unionByName(records.filter(~is_revisit), allowMissingColumns=True)


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline():
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        if not re.fullmatch(
            r"[0-9]{1,18}", length := headers.get("content-length", "")
        ):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"problem": "unreadable header"}
            continue
        is_resyncing = False
        block = read_block(stream, int(length))
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        yield {
            **{name: headers.get(header) for name, header in _NAMED_HEADERS.items()},
            "headers": headers,
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "problem": (
                TRUNCATED_ERROR
                if len(block) < int(length)
                else _find_digest_mismatch(headers, block, payload)
            ),
        }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="backslashreplace").rstrip("\r\n"):
        if name is not None and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _find_digest_mismatch(
    headers: dict[str, str], block: bytes, payload: bytes
) -> str | None:
    parts = (
        {"block": block}
        if headers.get("warc-type") == "revisit"
        else {"block": block, "payload": payload}
    )
    for part, content in parts.items():
        declared = headers.get(f"warc-{part}-digest", "")
        if declared.startswith("sha1:") and declared != warc_sha1_digest(content):
            return f"wrong {part} digest"
    return None
