"""Derived records read back by a plain reader of the format; all responses are made up for the test."""

from __future__ import annotations

import gzip

from shoplens.llm.warc_derivatives import derivative_records, sha1


def _response(number, headers, body):
    http = "\r\n".join(["HTTP/1.1 200 OK", *(f"{k}: {v}" for k, v in headers.items())]).encode() + b"\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{number}>\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def _read(record):
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(fields["Content-Length"])]
    assert version == "WARC/1.1" and rest == block + b"\r\n\r\n" and fields["WARC-Block-Digest"] == sha1(block)
    return fields, block.decode()


def test_both_records_keep_the_source_headers_and_digest(spark):
    text = "Grüße, world\n" * 3
    bodies = {"": text.encode(), "gzip": gzip.compress(text.encode()), "br": b"\x0b\x02\x80junk", "zstd": b"\x28\xb5\x2f\xfd"}
    rows = []
    for i, (encoding, body) in enumerate(bodies.items()):
        headers = {"Content-Type": "text/plain; charset=utf-8", "X-Note": "a: b"} | ({"Content-Encoding": encoding} if encoding else {})
        rows.append((i, encoding, _response(i, headers, body)))
    found = derivative_records(spark.createDataFrame(rows, "n int, encoding string, record binary"), keep=["encoding"]).collect()
    assert sorted((r.encoding, r.record_type, r.problem is None) for r in found) == [
        ("", "conversion", True), ("", "metadata", True), ("br", "metadata", False),
        ("gzip", "conversion", True), ("gzip", "metadata", True), ("zstd", "metadata", False),
    ]
    for r in found:
        fields, block = _read(r.record)
        assert fields["WARC-Source-Payload-Digest"] == r.source_digest == sha1(bodies[r.encoding])
        assert fields["WARC-Source-Header-x-note"] == "a: b" and fields["WARC-Refers-To"] == r.refers_to
        assert block == (text if r.record_type == "conversion" else r.content)
