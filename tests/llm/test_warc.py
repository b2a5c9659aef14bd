"""Tests for ARC-to-WARC conversion on hand-written files. All captures, including corrupt ones, are synthetic."""

import gzip
import random
import uuid
import zlib
from pathlib import Path

import pytest

from spanledger.llm.arc import TRUNCATED_ERROR, parse_arc
from spanledger.llm.archive_files import read_files
from spanledger.llm.warc import convert_arc, parse_warc, resolve_revisits
from tests.llm.rows import collect_multiset, table, with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\n\r\n"
HELLO_DIGEST = "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"

ARC_V1_SAMPLE = b"""filedesc://one.arc 0.0.0.0 19960923142103 text/plain 66
1 0 Tests
URL IP-address Archive-date Content-type Archive-length

http://a.example/two words 192.0.2.1 19961104142103 text/html; charset=latin1 24
HTTP/1.0 200 OK\r\n\r\nhello
dns:a.example 192.0.2.53 199611041421 text/dns 9
192.0.2.1
"""

ARC_V2_SAMPLE = b"""filedesc://two.arc 0.0.0.0 19970101000000 text/plain 200 - - 0 two.arc 112
2 0 Tests
URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length

http://b.example/ 192.0.2.2 19970102030405 text/html 302 5d41402a http://c.example/ 188 two.arc 24
HTTP/1.0 200 OK\r\n\r\nhello
"""


def make_arc_record(url: str, payload: bytes, date: str = "20000101000000") -> bytes:
    return (
        f"{url} 192.0.2.9 {date} no-type {len(HTTP_HEADER + payload)}\n".encode()
        + HTTP_HEADER
        + payload
        + b"\n"
    )


def make_archives_df(spark, *files: tuple):
    return table(spark, "path string, content binary", files)


def convert_and_parse(spark, output_dir: str, *files: tuple, **options):
    convert_arc(make_archives_df(spark, *files), output_dir, **options)
    return parse_warc(read_files(spark, output_dir))


def test_parses_arc_v1_and_v2_header_fields(spark):
    records_df = parse_arc(
        make_archives_df(
            spark, ("one", ARC_V1_SAMPLE), ("two", gzip.compress(ARC_V2_SAMPLE))
        )
    )
    assert set(
        collect_multiset(
            records_df.filter("offset > 0"),
            "version",
            "url",
            "content_type",
            "status",
            "location",
            "payload",
        )
    ) == {
        (
            1,
            "http://a.example/two words",
            "text/html; charset=latin1",
            None,
            None,
            b"hello",
        ),
        (1, "dns:a.example", "text/dns", None, None, b"192.0.2.1"),
        (2, "http://b.example/", "text/html", "302", "http://c.example/", b"hello"),
    }
    assert collect_multiset(records_df, "problem") == {(None,): 5}


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_generates_record_types_dates_ids_and_digests(request, session, output_dir):
    records_df = convert_and_parse(
        request.getfixturevalue(session),
        output_dir,
        ("one", ARC_V1_SAMPLE),
        ("two", ARC_V2_SAMPLE),
    )
    resolved_df = resolve_revisits(records_df, "payload")
    assert set(
        collect_multiset(
            resolved_df, "record_type", "date", "url", "original.payload", "problem"
        )
    ) == {
        ("warcinfo", "1996-09-23T14:21:03Z", None, None, None),
        ("warcinfo", "1997-01-01T00:00:00Z", None, None, None),
        (
            "response",
            "1996-11-04T14:21:03Z",
            "http://a.example/two%20words",
            None,
            None,
        ),
        ("resource", "1996-11-04T14:21:00Z", "dns:a.example", None, None),
        ("revisit", "1997-01-02T03:04:05Z", "http://b.example/", b"hello", None),
    }
    revisit = records_df.filter("record_type = 'revisit'").first()
    assert (revisit.http_head, revisit.payload, revisit.payload_digest) == (
        HTTP_HEADER,
        b"",
        HELLO_DIGEST,
    )
    assert (
        revisit.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'two#188#{HELLO_DIGEST}').urn}>"
    )
    assert revisit.headers["warc-refers-to-date"] == "1996-11-04T14:21:03Z"


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, output_dir):
    convert_arc(
        with_conflicting_columns(make_archives_df(spark, ("one", ARC_V1_SAMPLE))),
        output_dir,
    )
    remaining = b"".join(
        path.read_bytes() for path in Path(output_dir).glob("*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(members) == 3
    assert members[1].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert members[1].endswith(
        b"\r\nContent-Length: 24\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
    )


def test_round_trip_preserves_arbitrary_payloads(spark, output_dir):
    random_payloads = [random.Random(seed).randbytes(2**21) for seed in range(3)]
    payloads = [
        b"",
        b"\r\n\r\n",
        ARC_V2_SAMPLE,
        b"WARC/1.1\r\n",
        bytes(range(256)),
        *random_payloads,
        b"x" * (2**24 + 1),
    ]
    content = b"".join(
        make_arc_record(f"http://a.example/{n}", payload)
        for n, payload in enumerate(payloads)
    )
    records = convert_and_parse(
        spark, output_dir, (None, content), file_bytes=1
    ).collect()
    assert [row.payload for row in sorted(records, key=lambda row: row.url)] == payloads
    assert {row.problem for row in records} == {None}
    assert len({row.path for row in records}) == 4


def test_dedup_keeps_earliest_capture_and_skips_small_payloads(spark, output_dir):
    duplicates = [
        make_arc_record(
            f"http://a/{n}", b"a common page", "20010101" if n < 5 else "20000101"
        )
        for n in range(60)
    ]
    content = b"".join(
        [
            *duplicates,
            make_arc_record("http://b/1", b"x"),
            make_arc_record("http://b/2", b"x"),
        ]
    )
    records_df = resolve_revisits(
        convert_and_parse(spark, output_dir, ("one", content), min_revisit_bytes=2),
        "url",
    )
    responses = records_df.filter("record_type = 'response'").collect()
    assert sorted(row.url for row in responses) == [
        "http://a/5",
        "http://b/1",
        "http://b/2",
    ]
    assert collect_multiset(
        records_df.filter("record_type = 'revisit'"), "original.url"
    ) == {("http://a/5",): 59}


def test_reports_corruption_and_converts_remaining_records(spark, output_dir):
    corrupt_content = (
        b"no header\nnor this\n"
        + make_arc_record("http://a/1", b"1", "20001399")
        + make_arc_record("http://a/2", b"cut off")[:-5]
    )
    files = [
        ("noisy", corrupt_content),
        ("cut", gzip.compress(ARC_V1_SAMPLE)[:30]),
        ("null", None),
        ("empty", b""),
    ]
    files += [("twice", make_arc_record("http://a/3", b"3"))] * 2
    log_df = convert_arc(make_archives_df(spark, *files), output_dir)
    expected_errors = {
        ("noisy", "unreadable header"): 1,
        ("noisy", TRUNCATED_ERROR): 1,
        ("cut", "damaged compression"): 1,
    }
    assert (
        collect_multiset(log_df.dropna(subset="problem"), "path", "problem")
        == expected_errors
    )
    assert collect_multiset(
        parse_warc(read_files(spark, output_dir)),
        "date",
        "payload",
        "headers.`warc-truncated`",
    ) == {
        ("1970-01-01T00:00:00Z", b"1", None): 1,
        ("2000-01-01T00:00:00Z", b"cut", "unspecified"): 1,
        ("2000-01-01T00:00:00Z", b"3", None): 2,
    }


def test_parse_warc_validates_digests_headers_and_lengths(spark):
    header = f"WARC/1.0\r\nwarc-block-digest:\r\n {HELLO_DIGEST}\r\nContent-Length: 5\r\n\r\n".encode()
    content = (
        header + b"hello\r\n\r\n" + header + b"jello\r\n\r\nstray\r\n" + header + b"he"
    )
    errors = [
        row.problem
        for row in parse_warc(make_archives_df(spark, ("one", content))).collect()
    ]
    assert errors == [None, "wrong block digest", "unreadable header", TRUNCATED_ERROR]


def test_empty_input_returns_no_records(spark, output_dir):
    assert convert_and_parse(spark, output_dir).count() == 0
