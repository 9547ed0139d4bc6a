"""Tests for WARC processing. All archives and pages, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.errors import AnalysisException

from remitscope.llm.warc import read_warc, write_warc
from remitscope.llm.warc_derivatives import build_derivatives
from remitscope.llm.web_pages import read_html, read_response
from tests.llm.corpus import sorted_rows, with_conflicting_columns

SAMPLE_HTML = (
    "<!DOCTYPE html><title> Caf&eacute; </title><script>let t = '</p>';</script><!-- <p>no -->"
    "<h1>One <b>two</b></h1><P class='a>b'>1 < 2 &amp;\n"
    "  <a data-x=1 href='/x?a&amp;b'>é</a><br>end"
)
EXPECTED_TEXT = "One two\n1 < 2 & é\nend"
RECORD_SCHEMA = "header string, block binary"


def make_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(warc_type: str, block: bytes, *fields: str) -> tuple[str, bytes]:
    lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines), block


def serialise_warc(*records: tuple[str, bytes]) -> bytes:
    return b"".join(
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def parse_header_fields(header: str) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:])


def test_read_html_extracts_title_links_and_visible_text():
    assert read_html(SAMPLE_HTML) == ("Café", ["/x?a&b"], EXPECTED_TEXT)


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<!--", "<script>", "<title></titl", "&#1"]
)
def test_read_html_handles_long_malformed_markup(unit):
    assert read_html("<p>start<p>" + unit * 100_000)[2].startswith("start")


def test_response_bodies_are_dechunked_decompressed_and_decoded():
    compressed = gzip.compress(SAMPLE_HTML.encode("latin-1"))
    body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    content_type = "Content-Type: text/html;\r\n charset=ISO-8859-1"
    encoding = "Content-Encoding: gzip"
    assert (
        read_response(
            make_http_response(
                body, content_type, encoding, "Transfer-Encoding: chunked"
            )
        ).text
        == EXPECTED_TEXT
    )
    assert (
        read_response(make_http_response(compressed[:-20], content_type, encoding)).text
        is None
    )
    assert (
        read_response(
            make_http_response(b"a <b>", "Content-Type: text/plain; charset=nope")
        ).text
        == "a <b>"
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested = serialise_warc(record("response", b"inner"))
    blocks = [b"", bytes(range(256)), nested, nested, b"\r\n" * 5, b"long " * 500_000]
    records = [record("resource", block, "X-Note: größer") for block in blocks]
    output_dir = str(tmp_path / "archive")
    write_warc(
        spark.createDataFrame([*records, (None, b"x")], RECORD_SCHEMA),
        output_dir,
        compression,
        2,
    )
    rows = read_warc(spark, output_dir).collect()
    assert sorted_rows((row.header, bytes(row.block)) for row in rows) == sorted_rows(
        records
    )
    assert not any(row.defect for row in rows)


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [
        record("resource", block) for block in (b"", bytes(2**24), bytes(range(256)))
    ]
    write_warc(
        spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1), f"{tmp_path}/archive"
    )
    (file,) = (tmp_path / "archive").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        serialise_warc(warc_record) for warc_record in records
    ]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_write_warc_accepts_empty_input_and_rejects_overwrite(
    spark, tmp_path, compression
):
    output_dir = f"{tmp_path}/archive"
    empty_df = spark.createDataFrame([], RECORD_SCHEMA)
    write_warc(empty_df, output_dir, compression)
    assert read_warc(spark, output_dir).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(empty_df, output_dir, compression)


def test_read_warc_reports_corruption_and_continues(spark, tmp_path):
    valid_bytes = serialise_warc(record("resource", b"content"))
    corrupt_bytes = (
        b"junk\nmore\nWARC/1.1\r\nA: b\r\n\r\nx\n" + valid_bytes + valid_bytes[:-6]
    )
    (tmp_path / "a.warc").write_bytes(corrupt_bytes)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_bytes) * 2 + b"no gzip member"
    )
    rows = sorted(read_warc(spark, str(tmp_path)).collect())
    defects = ["stray_bytes", "no_length", None, "truncated", None, None, "unreadable"]
    assert [row.defect for row in rows] == defects
    assert [row.offset for row in rows[4:6]] == [0, len(valid_bytes)]


def test_derivatives_are_linked_valid_records(spark, tmp_path):
    inherited_fields = {
        "WARC-Target-URI": "https://example.com/é",
        "WARC-Date": "2025-01-02T03:04:05Z",
    }
    source_fields = {
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Block-Digest": "sha1:DECLARED",
        **inherited_fields,
    }
    block = make_http_response(SAMPLE_HTML.encode(), "Vary: a", "Vary: b")
    response = record(
        "response",
        block,
        *(f"{name}: {value}" for name, value in source_fields.items()),
    )
    output_dir = str(tmp_path / "derived")
    write_warc(
        build_derivatives(spark.createDataFrame([response], RECORD_SCHEMA)), output_dir
    )
    derivatives = [
        (parse_header_fields(row.header), row.block)
        for row in read_warc(spark, output_dir).collect()
    ]
    for fields, block in derivatives:
        assert (
            fields.items()
            >= {**inherited_fields, "WARC-Refers-To": "<urn:x:1>"}.items()
        )
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    (metadata_fields, metadata), (conversion_fields, text) = derivatives
    assert (metadata_fields["WARC-Type"], conversion_fields["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    assert text.decode() == EXPECTED_TEXT
    assert json.loads(metadata) == {
        "warc_header": response[0],
        "block_digest": "sha1:DECLARED",
        "payload_digest": f"sha256:{hashlib.sha256(SAMPLE_HTML.encode()).hexdigest()}",
        "http_status": 200,
        "http_headers": [
            {"name": "Vary", "value": "a"},
            {"name": "Vary", "value": "b"},
        ],
        "title": "Café",
        "links": ["/x?a&b"],
    }


def test_build_derivatives_handles_edge_case_records(spark):
    image = record(
        "response",
        make_http_response(b"\x89PNG", "Content-Type: image/png"),
        "WARC-Target-URI: i",
    )
    empty = (record("response", b"")[0], None)
    records = [image, image, empty, record("request", b"GET /"), (None, b"x")]
    records_df = with_conflicting_columns(
        spark.createDataFrame(records, RECORD_SCHEMA), "page warc_type record_id"
    )
    rows = build_derivatives(records_df).collect()
    assert sorted_rows((row.target_uri, row.warc_type) for row in rows) == sorted_rows(
        [("i", "metadata"), ("i", "metadata"), (None, "metadata"), (None, "conversion")]
    )
    assert (
        len({row.refers_to for row in rows}) == 2
        and len({row.record_id for row in rows}) == 3
    )
    assert build_derivatives(records_df.limit(0)).collect() == []
