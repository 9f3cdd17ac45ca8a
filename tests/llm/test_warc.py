"""Tests for WARC processing. All records and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
import zstandard

from tests.llm.corpus import generate_text
from tests.support import collect_tuples
from tillworks.llm import warc
from tillworks.llm.warc_records import Message, inflate, parse_record

PAGE = '<title>Caf&eacute;</title><meta name=a content="b"><p>Thé <a href="/x?a=1&amp;b">€</a><script>x</script><p>Two'


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(name, block, warc_type="response", more=""):
    header = (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: http://example.org/{name}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block


def response(name, body, *headers, more=""):
    return record(
        name,
        "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body,
        more=more,
    )


def derive_from_records(spark, records):
    df = spark.createDataFrame(
        list(enumerate(records)), "at int, record binary"
    ).selectExpr("*", "'mine' AS status")
    return warc.derive_records(df.coalesce(2))


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    payload = gzip.compress(PAGE.encode("cp1252"))
    chunked = b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        payload[:5],
        len(payload) - 5,
        payload[5:],
    )
    headers = [
        "Content-Type: text/html;\r\n charset=ISO-8859-1",
        "Content-Encoding: gzip",
    ]
    headers += ["Transfer-Encoding: chunked", "X: 1", "X: 2"]
    source = response(
        "a", chunked, *headers, more=f"WARC-Payload-Digest: {sha1(payload)}\r\n"
    )
    rows = {
        row.warc_type: row for row in derive_from_records(spark, [source]).collect()
    }
    metadata_record, text_record = (
        parse_record(rows[warc_type].record) for warc_type in ("metadata", "conversion")
    )

    for row, parsed in (
        (rows["metadata"], metadata_record),
        (rows["conversion"], text_record),
    ):
        assert (row.status, row.source_digest, row.digests_hold) == (
            "converted",
            sha1(payload),
            True,
        )
        assert row.refers_to == parsed.get("warc-refers-to") == "<urn:test:a>"
        assert row.block_digest == parsed.get("warc-block-digest") == sha1(parsed.body)
        assert parsed.get("warc-target-uri") == "http://example.org/a"
        assert parsed.get("warc-date") == "2024-05-06T07:08:09Z"
    assert (
        metadata_record.get("warc-concurrent-to")
        == text_record.get("warc-record-id")
        != metadata_record.get("warc-record-id")
    )
    assert text_record.body.decode() == "Thé €\nTwo"
    metadata = json.loads(metadata_record.body)
    assert metadata["warc"]["headers"] == list(map(list, parse_record(source).headers))
    assert metadata["http"]["headers"][-2:] == [["X", "1"], ["X", "2"]]
    assert metadata["html"] == {
        "title": "Café",
        "metas": [{"name": "a", "content": "b"}],
        "links": [{"tag": "a", "url": "/x?a=1&b"}],
    }


def test_assigns_status_to_every_edge_case_record(spark):
    plain_header = "Content-Type: text/plain"
    html_header = "Content-Type: text/html; charset=no-such"
    cases = [
        (None, "malformed", 0, None),
        (b"junk", "malformed", 0, None),
        (response("cut", b"abc")[:-1], "malformed", 0, None),
        (record("request", b"GET /", "request"), "not_a_response", 0, None),
        (
            record("dns", b"example.org. A", more="Content-Type: text/dns\r\n"),
            "not_text",
            1,
            None,
        ),
        (response("image", b"\x89PNG", "Content-Type: image/png"), "not_text", 1, None),
        (
            response("packed", b"\xff\xff", html_header, "Content-Encoding: gzip"),
            "undecodable",
            1,
            None,
        ),
        (response("empty", b"", html_header), "converted", 2, None),
        (
            response(
                "altered",
                b"b",
                plain_header,
                more=f"WARC-Payload-Digest: {sha1(b'a')}\r\n",
            ),
            "converted",
            2,
            False,
        ),
        *[
            (
                response("long", b"\xff word" * 500_000, plain_header),
                "converted",
                2,
                None,
            )
        ]
        * 2,
    ]
    derived_df = derive_from_records(spark, [raw for raw, *_ in cases])
    counts_df = derived_df.groupBy("at", "status", "digests_hold").agg(
        {"record_id": "count"}
    )
    assert collect_tuples(counts_df) == [
        (i, status, digests_match, count)
        for i, (_, status, count, digests_match) in enumerate(cases)
    ]
    assert (
        derived_df.filter("refers_to = '<urn:test:long>'")
        .select("record_id")
        .distinct()
        .count()
        == 2
    )
    assert derive_from_records(spark, []).isEmpty()


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress], ids=["plain", "a member per record"]
)
def test_archive_round_trip_is_lossless(spark, tmp_path, pack):
    sources = [
        response(i, b"WARC/1.0\r\n\r\ntext %d" % i, "Content-Type: text/plain")
        for i in range(5)
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(pack(source + b"\r\n\r\nstray line\n") for source in sources)
    )
    records_df = warc.read_records(spark, str(tmp_path / "crawl.warc"))
    assert [raw for _, raw in collect_tuples(records_df, "offset", "record")] == sources
    derived_df = warc.derive_records(records_df)
    warc.write_records(derived_df, str(tmp_path / "derived"))
    assert collect_tuples(
        warc.read_records(spark, str(tmp_path / "derived")), "record"
    ) == collect_tuples(derived_df, "record")


def test_reads_complete_records_from_truncated_archive(spark, tmp_path):
    complete_record = response("a", b"text")
    (tmp_path / "crawl.warc.gz").write_bytes(
        (gzip.compress(complete_record + b"\r\n\r\n") * 2)[:-60]
    )
    assert collect_tuples(
        warc.read_records(spark, str(tmp_path)), "offset", "record"
    ) == [(None, None), (0, complete_record)]


def test_streaming_large_archive_matches_in_memory_read(spark, tmp_path):
    sources = [
        response(n, b"\xff\r\n\r\n\r\nWARC/1.0\r\n\r\n" * n) for n in (0, 1, 5_000)
    ]
    for name in ("a.warc.gz", "b.warc.gz"):
        (tmp_path / name).write_bytes(
            b"".join(gzip.compress(source + b"\r\n\r\n") for source in sources)
        )
    streamed = collect_tuples(
        warc.read_records(spark, str(tmp_path), max_loaded_bytes=0)
    )
    assert (
        streamed == collect_tuples(warc.read_records(spark, str(tmp_path)))
        and [row[2] for row in streamed] == sources * 2
    )


def test_decompression_never_silently_drops_text(spark):
    text = generate_text("payload", 5_000).encode()
    gzip_payload = gzip.compress(text)
    zstd_payload = zstandard.compress(text)
    cases = [
        ("gzip", gzip_payload * 2 + b"\r\n", "converted", text * 2),
        ("zstd", zstd_payload * 2, "converted", text * 2),
        ("deflate", zlib.compress(text)[2:-4], "converted", text),
        ("gzip, zstd", zstandard.compress(gzip_payload), "converted", text),
        (
            "gzip",
            gzip_payload[:3_000],
            "truncated",
            zlib.decompressobj(31).decompress(gzip_payload[:3_000]),
        ),
        ("zstd", zstd_payload + zstd_payload[:50], "truncated", text),
    ]
    plain_header = "Content-Type: text/plain"
    records = [
        response(i, body, plain_header, f"Content-Encoding: {encoding}")
        for i, (encoding, body, *_) in enumerate(cases)
    ]
    actual = collect_tuples(
        derive_from_records(spark, records).filter("warc_type = 'conversion'"),
        "at",
        "status",
        "record",
    )
    assert [(status, raw.partition(b"\r\n\r\n")[2]) for _, status, raw in actual] == [
        case[2:] for case in cases
    ]
    size_limited_df = warc.derive_records(
        spark.createDataFrame([(records[0],)], "record binary").coalesce(1), len(text)
    )
    assert collect_tuples(size_limited_df, "status", "warc_type") == [
        ("too_large", "metadata")
    ]


def test_inflate_has_no_size_limit_by_default():
    content, is_complete = inflate(
        Message("", [("Content-Encoding", "gzip")], b""),
        gzip.compress(b"a" * 2**20) * 135,
    )
    assert (len(content), is_complete) == (135 << 20, True)
