"""Tests for WARC processing. All archives, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesHeaderParser

import pytest

from jobmart.llm import warc
from jobmart.llm.warc import (
    derive_records,
    derive_from_record,
    read_archives,
    write_archives,
)
from jobmart.operators.frames import create_small_df
from tests.brute_force.pages import HtmlTreeParser
from tests.llm.corpus import TextGenerator, read_sample_rows, add_conflicting_columns
from tests.support import assert_rows_equal

PAGE = (
    '<html><head><title>Caf&eacute;</title><meta name="robots" content="all"><script>"<p>no</p>"</script></head>'
    '<body><!-- no --><noscript>no</noscript><p>One <b>two</b>\nthree<br>é<p><a href="/a?x=1&amp;y">Next</a>'
).encode()


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(body=PAGE, headers="Content-Type: text/html", kind="response", name="a"):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    fields = f"WARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    fields += (
        f"WARC-Target-URI: http://example.org/\r\nWARC-Block-Digest: {sha1(block)}\r\n"
    )
    return (
        f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def opened(row):
    """Validate a derived record's length, digest and terminator, and return its header fields and decoded block."""
    header, _, rest = row["record"].partition(b"\r\n\r\n")
    fields = BytesHeaderParser().parsebytes(header.removeprefix(b"WARC/1.1\r\n"))
    block = rest[:-4]
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    assert rest.endswith(b"\r\n\r\n")
    return fields, block.decode()


def test_derives_linked_metadata_and_conversion_records():
    source = response(
        headers="Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nX-Long: one\r\n two"
    )
    (metadata, metadata_json), (conversion, text) = map(
        opened, derive_from_record(source)
    )
    assert text == "Café\nOne two three\né\nNext"
    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        conversion["WARC-Concurrent-To"]
        == metadata["WARC-Record-ID"]
        != conversion["WARC-Record-ID"]
    )
    envelope = json.loads(metadata_json)["Envelope"]
    for fields in (metadata, conversion):
        assert (fields["WARC-Refers-To"], fields["WARC-Target-URI"]) == (
            "<urn:test:a>",
            "http://example.org/",
        )
        assert (
            fields["WARC-Refers-To-Block-Digest"]
            == envelope["WARC-Header-Metadata"]["WARC-Block-Digest"]
        )
        assert fields["WARC-Refers-To-Payload-Digest"] == sha1(PAGE)
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
        "X-Long": "one two",
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "robots", "content": "all"}]},
        "Links": [{"path": "A@/href", "url": "/a?x=1&y", "text": "Next"}],
    }


@pytest.mark.parametrize(
    ("headers", "body", "text"),
    [
        ("content-type: TEXT/HTML; charset=ISO-8859-1", b"<p>\xe9", "é"),
        ("Content-Type: text/html", b'<meta charset="windows-1252">\x80', "€"),
        ("Content-Type: text/plain; charset=nonsense", b"<a>\xff", "<a>�"),
        (
            "Content-Type: text/plain\r\nTransfer-Encoding: chunked",
            b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
            "abc",
        ),
        (
            "Content-Type: text/html\r\nContent-Encoding: gzip",
            gzip.compress(b"<p>packed", mtime=0),
            "packed",
        ),
        ("Content-Type: text/html; charset=iso-8859-1", b"\x92\x80", "’€"),
        (
            "Content-Type: text/html",
            b"<!--<meta charset=koi8-r>-->" * 50 + b"<meta charset=latin1>\xe9t\xe9",
            "été",
        ),
        ("Content-Type: text/plain; charset=latin1", "été".encode("utf-16"), "été"),
        ("Content-Type: text/html", b"a&#" + b"9" * 5000 + b";", "a�"),
        (
            "Content-Encoding: gzip",
            gzip.compress(b"<p>one ", mtime=0) + gzip.compress(b"two", mtime=0),
            "one two",
        ),
        ("Content-Encoding: deflate", zlib.compress(b"<p>wrapped"), "wrapped"),
        ("Content-Encoding: deflate", zlib.compress(b"<p>raw", wbits=-15), "raw"),
        ("Server: x", b" <p>sniffed", "sniffed"),
        ("Content-Type: text/html", b"", ""),
        ("Content-Type: image/png", b"\x89PNG", None),
    ],
    ids=lambda value: ascii(value)[:30],
)
def test_decodes_body_according_to_headers(headers, body, text):
    assert [
        opened(row)[1] for row in derive_from_record(response(body, headers))[1:]
    ] == [text] * (text is not None)


def test_truncated_body_is_partially_recovered_and_flagged():
    text = TextGenerator().prose(9000)
    compressed = gzip.compress(text.encode())
    headers = "Content-Type: text/plain\r\n"
    for body in (
        compressed[: len(compressed) // 2],
        compressed[:-8] + bytes(8),
        compressed + compressed[:5],
    ):
        _, conversion = derive_from_record(
            response(body, f"{headers}Content-Encoding: gzip")
        )
        assert conversion["problem"] == "damaged compressed content"
        assert (
            text.startswith(recovered := opened(conversion)[1])
            and len(recovered) > len(text) // 3
        )
    _, conversion = derive_from_record(
        response(b"2\r\nab\r\n9\r\nc", f"{headers}Transfer-Encoding: chunked")
    )
    assert (opened(conversion)[1], conversion["problem"]) == (
        "abc",
        "incomplete chunked content",
    )


def test_large_body_is_fully_converted_unless_size_limit_is_set():
    record = response(
        gzip.compress(b"a" * (1 << 20)) * 130,
        "Content-Type: text/plain\r\nContent-Encoding: gzip",
    )
    assert [
        (row["problem"], row["content_length"]) for row in derive_from_record(record)
    ][1:] == [(None, 130 << 20)]
    assert [row["problem"] for row in derive_from_record(record, 1 << 21)] == [
        "oversized compressed content"
    ]


def test_exceptions_are_reported_per_record(monkeypatch):
    monkeypatch.setattr(warc, "describe_html", lambda html: bytes(1 << 62))
    assert derive_from_record(response()) == [
        {"refers_to": "<urn:test:a>", "problem": "failed with MemoryError()"}
    ]


def test_sample_text_and_links_match_reference_parser():
    for page in read_sample_rows("pages"):
        root = HtmlTreeParser(page["html"]).root
        for hidden_node in (
            node
            for tag in ("noscript", "svg", "template")
            for node in root.find_all(tag)
        ):
            hidden_node.children.clear()
        (_, metadata_json), (_, text) = map(
            opened, derive_from_record(response(page["html"].encode()))
        )
        html_metadata = json.loads(metadata_json)["Envelope"]["Payload-Metadata"][
            "HTTP-Response-Metadata"
        ]["HTML-Metadata"]
        assert "".join(text.split()) == "".join("".join(root.pieces()).split())
        expected_links = [
            node.attributes["href"]
            for node in root.find_all("a")
            if node.attributes.get("href")
        ]
        assert [
            link["url"] for link in html_metadata["Links"] if link["path"] == "A@/href"
        ] == expected_links


def test_empty_input_returns_no_rows(spark):
    assert derive_records(create_small_df(spark, [], "record binary")).collect() == []


def test_reports_corrupt_records_and_skips_non_responses(spark):
    records = [
        None,
        b"",
        b"junk",
        response(kind="request"),
        response()[:-30],
        response().replace(b"One", b"Won"),
    ]
    records += [
        response(b"x", "Content-Encoding: gzip"),
        response(b"<a href=x>word " * 50_000),
        response(),
        response(),
    ]
    records_df = add_conflicting_columns(
        create_small_df(spark, [(record,) for record in records], "record binary")
    )
    actual = derive_records(records_df).collect()
    expected_errors = ["unreadable record"] * 3 + [
        "truncated, wrong block digest",
        "wrong block digest",
    ] * 2
    assert_rows_equal(
        [(row.problem,) for row in actual],
        zip([*expected_errors, "damaged compressed content", *[None] * 6]),
    )
    assert len({row.record for row in actual if row.problem is None}) == 4


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_write_read_round_trip(spark, output, compression):
    records = [
        response(bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n" * n, name=str(n))
        for n in range(20)
    ]
    write_archives(
        create_small_df(
            spark, list(zip([*records, None])), "record binary"
        ).repartition(3),
        output,
        compression,
    )
    assert_rows_equal(read_archives(spark, output).select("record"), zip(records))


def test_reads_gzip_members_up_to_truncation_point(spark, tmp_path):
    members = [gzip.compress(response(name=name)) for name in "abc"]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members)[:-40])
    metadata_df = derive_records(read_archives(spark, str(tmp_path))).where(
        "warc_type = 'metadata'"
    )
    expected = [
        ("<urn:test:a>", None),
        ("<urn:test:b>", None),
        ("<urn:test:c>", "truncated, wrong block digest"),
    ]
    assert_rows_equal(metadata_df.select("refers_to", "problem"), expected)
