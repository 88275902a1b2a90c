"""Tests for WARC derivatives. All records are synthetic, and some are deliberately malformed."""

import gzip
import json
import zlib
from base64 import b32encode
from collections import Counter
from datetime import datetime
from hashlib import sha1, sha256

import pytest

from palmares.llm import derivatives, warc
from palmares.llm.__main__ import main
from palmares.session import temporary_settings
from tests.llm.support import assert_no_shuffle, with_conflicting_columns

PAGE = """<html><head><title>Caf&eacute;</title><meta name=robots content="noindex"><style>p{}
</style></head><nav><a href="/a?b=1&amp;c=2">Home</a></nav><p>Crème  <b>brûlée</b><img src=x.png>"""
HTML = "Content-Type: text/html"


def format_sha1_digest(data):
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def record(name, body=b"", http=HTML, kind="response", fields=""):
    block = (
        body if http is None else f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    )
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n{fields}"
        f"WARC-Date: 2020-02-03T04:05:06Z\r\nWARC-Target-URI: http://example.com/{name}\r\n"
        f"WARC-Block-Digest: {format_sha1_digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def parse_warc_strict(data):
    """Yield each record's header fields and block, using only Content-Length to delimit blocks."""
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (
            version in ("WARC/1.0", "WARC/1.1")
            and data[length : length + 4] == b"\r\n\r\n"
        )
        assert fields["WARC-Block-Digest"] == format_sha1_digest(data[:length])
        yield fields, data[:length]
        data = data[length + 4 :]


def table(spark, records):
    return spark.createDataFrame(
        [(raw_record,) for raw_record in records], "record binary"
    )


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    digest = "sha256:" + sha256(PAGE.encode()).hexdigest()
    http = f"{HTML}\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n folded"
    source = record(
        "a", PAGE.encode(), http, fields=f"WARC-Payload-Digest: {digest}\r\n"
    )
    result_df = derivatives.build_derivatives(
        table(spark, [source]), created_at=datetime(2026, 1, 2)
    )
    rows = result_df.collect()
    (metadata_fields, metadata), (conversion_fields, text) = (
        next(parse_warc_strict(row.record)) for row in rows
    )
    assert text.decode() == "Home\nCrème brûlée"
    assert (metadata_fields["WARC-Type"], conversion_fields["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    for fields, row in zip((metadata_fields, conversion_fields), rows):
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:a>"
        assert fields["WARC-Target-URI"] == row.target_uri == "http://example.com/a"
        assert fields["WARC-Date"] == "2026-01-02T00:00:00Z"
        assert (row.source_payload_digest, row.http_status, row.problems) == (
            digest,
            200,
            [],
        )
    metadata, (source_fields, _) = json.loads(metadata), next(parse_warc_strict(source))
    assert dict(metadata["warc_headers"]) == source_fields
    assert metadata["block_digest"] == source_fields["WARC-Block-Digest"]
    assert metadata["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b; folded"],
    ]
    assert (metadata["title"], metadata["metas"][0]["content"]) == ("Café", "noindex")
    assert metadata["links"] == [
        {"tag": "a", "url": "/a?b=1&c=2", "text": "Home"},
        {"tag": "img", "url": "x.png"},
    ]


def test_handles_encoded_and_malformed_responses(spark):
    gzipped = gzip.compress(b"<p>packed")
    gzip_headers = f"{HTML}\r\nContent-Encoding: gzip"
    chunks = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = [
        (
            record(1, chunks, f"{gzip_headers}\r\nTransfer-Encoding: chunked"),
            "packed",
            [],
        ),
        (
            record(
                2, zlib.compress(b"bare")[2:-4], f"{HTML}\r\nContent-Encoding: deflate"
            ),
            "bare",
            [],
        ),
        (record(3, "да".encode("koi8-r"), f"{HTML}; charset=KOI8-R"), "да", []),
        (record(4, b"<meta charset='latin1'>\x80\xe9"), "€é", []),
        (record(5, b"caf\xe9 au lait", f"{HTML}; charset=base64"), "café au lait", []),
        (
            record(6, " a\n <b> ".encode("utf-16"), "Content-Type: text/plain"),
            " a\n <b> ",
            [],
        ),
        (record(7), "", []),
        (record(8, b"<p>word" * 200_000), "\n".join(["word"] * 200_000), []),
        (record(9, b"\x89PNG\xff", "Content-Type: image/png"), None, []),
        (
            record(10, b"cut off here")[:-9],
            "cut off",
            ["truncated", "block_digest_differs"],
        ),
        (
            record(11, b"x", fields="WARC-Payload-Digest: md5:0\r\n"),
            "x",
            ["payload_digest_differs"],
        ),
        (record(12, b"\xff\xff", gzip_headers), None, ["corrupt_content_encoding"]),
        (
            record(13, gzip.compress(bytes(5_000)), gzip_headers),
            None,
            ["inflates_too_far"],
        ),
        (
            record(14, b"x", f"{HTML}\r\nContent-Encoding: br"),
            None,
            ["unknown_content_encoding"],
        ),
        (record(15, b"example.com. A 192.0.2.1", None), None, ["not_http"]),
        (
            b"WARC/1.0\nWARC-Type: response",
            None,
            ["no_record_id", "no_length", "not_http"],
        ),
        (b"\x00junk", None, ["not_a_warc_record"]),
    ]
    skipped = [None, record(16, kind="request"), record(17, kind="warcinfo")]
    df = with_conflicting_columns(
        table(spark, skipped + [case[0] for case in cases]), "problems"
    )
    result_df = derivatives.build_derivatives(df, max_inflated_bytes=4_096)
    assert_no_shuffle(result_df)
    actual = []
    for row in result_df.collect():
        ((_, block),) = parse_warc_strict(row.record)
        if row.warc_type == "metadata":
            actual.append((None, json.loads(block)["problems"]))
        else:
            actual[-1] = (block.decode(), row.problems)
    assert actual == [case[1:] for case in cases]
    assert derivatives.build_derivatives(df.limit(0)).collect() == []


def test_duplicate_responses_produce_identical_bytes(spark):
    result_df = derivatives.build_derivatives(
        table(spark, [record(1, b"a")] * 2 + [record(2, b"a")])
    )
    assert sorted(Counter(row.record for row in result_df.collect()).values()) == [
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_binary_and_nested_records_round_trip(spark, location, compression):
    records = [record(n, bytes(range(256)) * n) for n in range(20)]
    records += [record("nested", b"".join(records[:3])), record("blank", b"\r\n" * 5)]
    records += [record("empty", http=None), record("last", b"WARC/1.0")]
    warc.write_archives(
        table(spark, [None, *records]).coalesce(2), location, compression
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        rows = warc.read_archives(spark, location).collect()
    assert Counter(row.record for row in rows) == Counter(records)


def test_uncompressed_file_is_split_on_record_boundaries(spark, tmp_path):
    records = [record(n, b"x" * n) for n in range(200)]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        df = warc.read_archives(spark, str(tmp_path)).selectExpr(
            "record", "spark_partition_id()"
        )
        rows = df.collect()
    assert (
        Counter(row[0] for row in rows) == Counter(records)
        and len({r[1] for r in rows}) > 5
    )


def test_cli_writes_derivative_files_from_crawl(spark, tmp_path):
    members = (gzip.compress(record(n, f"<p>page {n}".encode())) for n in range(5))
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    main(
        [
            "derive_from_archives",
            str(tmp_path / "crawl.warc.gz"),
            "--save",
            str(tmp_path / "out"),
        ]
    )
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    texts = [
        block
        for fields, block in parse_warc_strict(data)
        if fields["WARC-Type"] == "conversion"
    ]
    assert texts == [b"page %d" % n for n in range(5)]
