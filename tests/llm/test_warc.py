"""WARC processing tests. The pages, URLs and corrupt records are synthetic test data."""

import base64
import gzip
import hashlib
import json

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tillwise.llm.derivatives import build_derivatives
from tillwise.llm.warc import format_record, read_warc, write_warc
from tillwise.llm.web_pages import parse_html
from tillwise.sources.tables import create_literal_df

SAMPLE_HTML = (
    '<!DOCTYPE html><html><head><meta name="author" content="A &amp; B"><title>Café\n menu</title>'
    '<style>p{}</style><script src="/x.js">var t="</p>";</script></head><body><!-- <p>hidden</p> -->'
    "<p>Tea &lt; <b>cof</b>fee<br>See <a title=\"a > b\" href='/more?a=1&amp;b=2'>all <i>drinks</i></a>.<p>1 < 2"
)
EXPECTED_TEXT = "Café menu\nTea < coffee\nSee all drinks.\n1 < 2"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(payload, headers="Content-Type: text/html", number=1):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": "https://example.org/menu",
        "WARC-Payload-Digest": sha1(payload),
    }
    return format_record(
        fields.items(), f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    )


def table(spark, records):
    return create_literal_df(
        spark, list(enumerate(records)), "number int, record binary"
    )


def split_warc_record(record):
    header, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[:-4]
    assert (version, rest[-4:]) == ("WARC/1.1", b"\r\n\r\n")
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    return fields, block.decode()


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    source = response(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n continued",
    )
    source_fields, _ = split_warc_record(source)
    rows = build_derivatives(table(spark, [source])).collect()
    (metadata, metadata_json), (conversion, text) = (
        split_warc_record(row.record) for row in rows
    )

    assert (metadata["WARC-Type"], conversion["WARC-Type"], text) == (
        "metadata",
        "conversion",
        EXPECTED_TEXT,
    )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for fields, row in zip((metadata, conversion), rows):
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:1>"
        assert (
            fields["WARC-Source-Payload-Digest"]
            == row.source_payload_digest
            == sha1(SAMPLE_HTML.encode())
        )
        assert fields["WARC-Source-Block-Digest"] == source_fields["WARC-Block-Digest"]
        assert all(
            fields[name] == source_fields[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )

    page_metadata = json.loads(metadata_json)
    assert dict(page_metadata["warc_headers"]) == source_fields
    assert page_metadata["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b continued"],
    ]
    assert (page_metadata["title"], page_metadata["metas"]) == (
        "Café menu",
        [{"name": "author", "content": "A & B"}],
    )
    assert page_metadata["links"] == [
        {"element": "script", "url": "/x.js"},
        {"element": "a", "url": "/more?a=1&b=2", "text": "all drinks"},
    ]


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    sources = [
        response(
            chunked,
            "content-type: TEXT/HTML\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        response(
            SAMPLE_HTML.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        response(
            b"<meta charset='cp1252'>" + SAMPLE_HTML.encode("cp1252"), "Server: x"
        ),
        response(SAMPLE_HTML.encode("utf-16")),
        response(SAMPLE_HTML.encode(), "Content-Type: text/html; charset=nonsense"),
        response(EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ]
    conversions_df = build_derivatives(table(spark, sources)).filter(
        "warc_type = 'conversion' and problem is null"
    )
    assert [split_warc_record(row.record)[1] for row in conversions_df.collect()] == [
        EXPECTED_TEXT
    ] * len(sources)


def test_handles_malformed_and_edge_case_records(spark):
    valid_record = response(SAMPLE_HTML.encode())
    both_types = ["metadata", "conversion"]
    cases = [
        (None, [None], "not a WARC record"),
        (b"\xff\xfe junk", [None], "not a WARC record"),
        (valid_record.replace(b"response", b"request"), [], None),
        (valid_record, both_types, None),
        (valid_record, both_types, None),
        (response(b""), both_types, None),
        (response(b"<p>long</p>" * 100_000), both_types, None),
        (response(b"\x89PNG", "Content-Type: image/png"), ["metadata"], None),
        (
            valid_record.replace(b"Tea", b"Tee"),
            both_types,
            "wrong block digest; wrong payload digest",
        ),
        (
            valid_record[:-20],
            both_types,
            "cut off; wrong block digest; wrong payload digest",
        ),
        (b"WARC/1.0\r\nWARC-Type: response", ["metadata"], "no content length"),
        (
            response(b"\xff\xff", "Content-Type: text/html\r\nContent-Encoding: gzip"),
            ["metadata"],
            "the compressed payload is damaged",
        ),
    ]
    result_df = build_derivatives(
        with_conflicting_columns(table(spark, [case[0] for case in cases]))
    )
    assert_conflicting_columns_preserved(result_df)
    rows = result_df.collect()
    expected = [
        (number, warc_type, error)
        for number, (_, warc_types, error) in enumerate(cases)
        for warc_type in warc_types
    ]
    assert [(row.number, row.warc_type, row.problem) for row in rows] == expected
    assert [row.record for row in rows if row.number == 3] == [
        row.record for row in rows if row.number == 4
    ]
    assert max(row.content_length or 0 for row in rows) == len("long\n") * 100_000 - 1


@pytest.mark.parametrize(
    "broken",
    ["<a ", "<!--", "<script>", '<a x="', "<", "&#" + "9" * 5000, "<a href=x>y"],
)
def test_parses_malformed_html_in_linear_time(broken):
    assert parse_html("start " + broken * (300_000 // len(broken))).text.startswith(
        "start"
    )


def test_empty_input_yields_no_derivatives(spark):
    assert build_derivatives(table(spark, [])).collect() == []


@pytest.mark.parametrize("compress", [True, False])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compress):
    payloads = [
        bytes(range(256)),
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        SAMPLE_HTML.encode(),
    ]
    records = [
        response(payload, number=number) for number, payload in enumerate(payloads)
    ]
    write_warc(
        table(spark, [*records, None]).coalesce(1),
        str(tmp_path / "out"),
        compress,
        records_per_file=3,
    )
    rows = read_warc(spark, str(tmp_path / "out")).orderBy("file", "offset").collect()
    assert [bytes(row.record) for row in rows] == records
    assert [row.offset for row in rows] == [
        0,
        len(records[0]),
        len(records[0]) + len(records[1]),
        0,
    ]


def test_recovers_records_from_truncated_multi_member_gzip(spark, tmp_path):
    records = [response(SAMPLE_HTML.encode(), number=number) for number in range(3)]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))[:-60]
    )
    *complete, partial = [
        bytes(row.record) for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert complete == records[:2]
    assert records[2].startswith(partial) and partial != records[2]
