"""Tests for WARC I/O and WAT/WET derivatives. All pages, hosts and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from sparkmart.llm.batches import TARGET_CHUNK_BYTES
from sparkmart.llm.warc_derivatives import build_derivatives, derive_records
from sparkmart.llm.warc_files import format_header, header_field, read_warc, write_warc
from sparkmart.llm.web_pages import parse_html, parse_http_response
from tests.compare import assert_same_rows, planned

_HTML_PAGE = """<!DOCTYPE html><html><head><title>Tide &amp; time</title>
<meta name="robots" content='none'><script>var end = "</p>";</script><style>p{}</style></head>
<body><!-- <p>hidden</p> --><h1>Caf&eacute;   hours</h1><p>Open <b>daily</b>,
see <A title="a > b" HREF="/map?x=1&amp;y=2">our <i>map</i></a>.<br>1 < 2<img src=door.png>"""
_EXPECTED_TEXT = "Café hours\nOpen daily, see our map.\n1 < 2"
_SCHEMA = "header string, block binary"


def _compute_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_http_response(body: bytes, *headers: str, status: str = "200 OK") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body


def _record(
    name: str, block: bytes, kind: str = "response", **extra_fields: str
) -> tuple[str, bytes]:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2023-05-06T07:08:09Z",
        "WARC-Target-URI": f"https://{name}.example/",
    }
    return format_header(fields | extra_fields, block), block


def _fields(header: str) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:])


def _serialize_warc_record(header: str, block: bytes) -> bytes:
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    block = _build_http_response(
        _HTML_PAGE.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
    )
    header, _ = source = _record(
        "cafe",
        block,
        **{"WARC-Payload-Digest": _compute_sha1_digest(_HTML_PAGE.encode())},
    )
    derived_df = derive_records(spark.createDataFrame([source], _SCHEMA).coalesce(1))
    assert "Exchange" not in planned(derived_df)
    text, metadata = sorted(derived_df.collect())
    for row in (text, metadata):
        assert (
            row.digests_match
            and _fields(row.header).items()
            >= {
                "WARC-Type": row.record_type,
                "WARC-Record-ID": row.record_id,
                "WARC-Refers-To": "<urn:test:cafe>",
                "WARC-Target-URI": "https://cafe.example/",
                "WARC-Date": "2023-05-06T07:08:09Z",
                "WARC-Source-Block-Digest": _compute_sha1_digest(block),
                "WARC-Source-Payload-Digest": _compute_sha1_digest(_HTML_PAGE.encode()),
                "WARC-Block-Digest": _compute_sha1_digest(row.block),
                "Content-Length": str(len(row.block)),
            }.items()
        )
    assert text.block.decode() == _EXPECTED_TEXT
    assert (
        _fields(metadata.header)["WARC-Concurrent-To"]
        == text.record_id
        != metadata.record_id
    )

    envelope = json.loads(metadata.block)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == _fields(header)
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert response["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
    }
    assert response["HTML-Metadata"] == {
        "Head": {
            "Title": "Tide & time",
            "Metas": [{"name": "robots", "content": "none"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/map?x=1&y=2", "text": "our map"},
            {"path": "IMG@/src", "url": "door.png"},
        ],
    }


def test_handles_edge_case_records(spark):
    html_header = "Content-Type: text/html"
    long_page = _record("long", _build_http_response(b"<p>word" * 200_000, html_header))
    tampered = _record("tampered", _build_http_response(b"true", html_header))[
        0
    ], _build_http_response(b"fake", html_header)
    records = [
        long_page,
        tampered,
        tampered,
        _record("image", _build_http_response(b"\x89PNG", "Content-Type: image/png")),
        _record(
            "gone", _build_http_response(b"Sorry", html_header, status="404 Not Found")
        ),
        _record("blank", _build_http_response(b"", html_header)),
        _record("request", b"GET / HTTP/1.1", "request"),
        ("WARC/1.0\nwarc-type: response", None),
        (None, b"no header"),
    ]
    records_df = (
        spark.createDataFrame(records, _SCHEMA)
        .selectExpr("*", "1 AS record_id")
        .coalesce(2)
    )
    derived = derive_records(records_df).collect()
    record_types = ("conversion", "metadata")
    assert_same_rows(
        [(row.refers_to, row.record_type, row.digests_match) for row in derived],
        [
            *[
                (f"<urn:test:{name}>", kind, True)
                for name in ("long", "blank")
                for kind in record_types
            ],
            *[("<urn:test:tampered>", kind, False) for kind in record_types * 2],
            *[(f"<urn:test:{name}>", "metadata", True) for name in ("image", "gone")],
            (None, "metadata", None),
        ],
    )
    assert derived[0].block == b"\n".join([b"word"] * 200_000)
    assert derived[2:4] == derived[4:6]
    assert derive_records(records_df.limit(0)).isEmpty()


_GZIPPED_BODY = gzip.compress("é".encode())


@pytest.mark.parametrize(
    ("body", "headers", "text"),
    [
        (b"\xe9", ["content-type: TEXT/HTML;\r\n charset=ISO-8859-1"], "é"),
        (b"<meta charset='latin-1'>\xe9", [], "é"),
        (b"\xef\xbb\xbf\xe9", [], "\ufffd"),
        (b"a", ["Content-Type: text/html; charset=nonsense"], "a"),
        (b"<b>  a", ["Content-Type: text/plain"], "<b>  a"),
        (b"2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n", ["Transfer-Encoding: chunked"], "abc"),
        (b"joined already", ["Transfer-Encoding: chunked"], "joined already"),
        (_GZIPPED_BODY, ["Content-Encoding: gzip"], "é"),
        (b"\xff\xff", ["Content-Encoding: gzip"], None),
    ],
    ids=range(9),
)
def test_http_bodies_are_decompressed_and_decoded(body, headers, text):
    page = parse_http_response(
        _build_http_response(body, "Content-Type: text/html", *headers)
    ).page()
    assert (page and page.text) == text


@pytest.mark.parametrize(
    "fault", ["<!--", "<script>", "<a b='", "<a ", "<", "<title", "&#99999"]
)
def test_long_malformed_html_does_not_raise_or_hang(fault):
    assert parse_html("kept<p>" + fault * 50_000 + "9" * 5000).text.startswith("kept")


def test_files_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    blocks = [b"", bytes(range(256)), b"\r\n\r\nWARC/1.0\r\n", b"x" * 2**24]
    records = [_record(f"r{i}", block) for i, block in enumerate(blocks)]
    records_df = spark.createDataFrame(
        [*records, (None, b"left out")], _SCHEMA
    ).coalesce(1)
    write_warc(records_df, tmp_path / "out", records_per_file=3)
    files = sorted(tmp_path.glob("out/*.warc.gz"))
    members = []
    remaining = b"".join(file.read_bytes() for file in files)
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(files) == 2 and list(filter(None, members)) == [
        _serialize_warc_record(*r) for r in records
    ]
    fields = header_field("warc-type"), header_field("Type")
    actual_df = read_warc(spark, tmp_path / "out").select(
        "header", "block", *fields, "problem"
    )
    assert sorted(actual_df.collect()) == [
        (*record, "response", None, None) for record in records
    ]


def test_reader_recovers_after_corrupt_gzip_members(spark, tmp_path):
    blocks = [f"page {i} ".encode() * 40 for i in range(6)]
    members = [
        gzip.compress(_serialize_warc_record(*_record("a", block)), mtime=0)
        for block in blocks
    ]
    # These corruption patterns are synthetic.
    corruptions = {
        "magic": lambda member: b"??" + member[2:],
        "body": lambda member: member[:40] + b"\xff" * 20 + member[60:],
        "checksum": lambda member: member[:-8] + b"\xff" * 4 + member[-4:],
        "cut": lambda member: member[: len(member) // 2],
    }
    expected, actual = {}, {}
    for name, corrupt in corruptions.items():
        for corrupt_indices in [0], [2], [1, 3, 4]:
            file = tmp_path / f"{name}{corrupt_indices[0]}.warc.gz"
            file_members = [
                corrupt(member) if i in corrupt_indices else member
                for i, member in enumerate(members)
            ]
            file.write_bytes(b"".join(file_members))
            expected[file.name] = [
                "damaged compression" if i in corrupt_indices else block
                for i, block in enumerate(blocks)
            ]
    # Adjacent members with corrupt gzip headers are reported as a single corrupt range.
    del expected["magic1.warc.gz"][4]
    for row in read_warc(spark, tmp_path).collect():
        actual.setdefault(row.file.rpartition("/")[2], []).append(
            row.problem or row.block
        )
    assert actual == expected


def test_reads_gzip_members_not_aligned_with_record_boundaries(spark, tmp_path):
    blocks = [b"first", b"long" * TARGET_CHUNK_BYTES, b"last"]
    warc_bytes = b"".join(
        _serialize_warc_record(*_record("a", block)) for block in blocks
    )
    padded = (
        gzip.compress(warc_bytes[:100]) + bytes(9) + gzip.compress(warc_bytes[100:])
    )
    # Synthetic corruption: a member containing all three records is truncated in the last record.
    (tmp_path / "a.warc.gz").write_bytes(padded + gzip.compress(warc_bytes)[:-20])
    actual = [row.problem or row.block for row in read_warc(spark, tmp_path).collect()]
    assert actual == [*blocks, *blocks[:2], "damaged compression"]


def test_build_derivatives_skips_and_counts_corrupt_records(spark, tmp_path):
    valid = [
        _serialize_warc_record(
            *_record(n, _build_http_response(n.encode(), "Content-Type: text/plain"))
        )
        for n in "abcde"
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/empty.warc").write_bytes(b"")
    uncompressed = [
        valid[0],
        b"stray\nbytes\n",
        valid[1],
        b"WARC/1.0\r\nno: length\r\n\r\n",
        valid[2][:-9],
    ]
    (tmp_path / "in/plain.warc").write_bytes(b"".join(uncompressed))
    (tmp_path / "in/cut.warc.gz").write_bytes(
        gzip.compress(valid[3]) + gzip.compress(valid[4])[:40]
    )
    counts = build_derivatives(spark, tmp_path / "in", tmp_path / "out")
    assert counts == {"wat": 3, "wet": 3, "damaged": 4}
    wet_rows = read_warc(spark, tmp_path / "out/wet").collect()
    assert sorted(row.block for row in wet_rows) == [b"a", b"b", b"d"]
    assert list(tmp_path.glob("out/wat/*.warc.wat.gz"))
