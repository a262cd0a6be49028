"""Derive metadata and plain-text conversion records from archived HTTP responses (WARC/1.1).

Each response record gives a ``metadata`` record with what the server said
(status line and headers) and the digest of the source payload, and, if its
payload is text, a ``conversion`` record with the plain text. Both name the
response in ``WARC-Refers-To`` and keep its target, date, payload digest and
headers (as ``WARC-Source-`` fields), so the derivatives can be stored apart and
still be traced and checked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .markup import plain_text

RECORD = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "source_headers map<string,string>, source_digest string, block_digest string, content string, record binary, problem string"
)


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by name in lower case; repeated ones are joined by a comma."""
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            name = name.strip().lower()
            found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return found


def sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def _body_text(headers: dict[str, str], body: bytes) -> str | None:
    """Plain text of a payload, or None if it is not text."""
    kind, _, rest = headers.get("content-type", "").lower().partition(";")
    if not (kind.strip().startswith("text/") or kind.strip() in ("application/xhtml+xml", "application/xml")):
        return None
    if headers.get("transfer-encoding", "").lower() == "chunked":
        body = _unchunked(body)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("gzip", "x-gzip"):
        body = gzip.decompress(body)
    elif encoding == "deflate":
        body = zlib.decompress(body)
    elif encoding not in ("", "identity"):
        raise ValueError(f"unknown encoding {encoding}")
    charset = rest.partition("charset=")[2].split(";")[0].strip(" \"'") or "utf-8"
    try:
        text = body.decode(charset, "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return plain_text(text) if "html" in kind else text


def _build(kind: str, source: dict[str, str], content_type: str, content: str, headers: dict, digest: str) -> dict:
    refers_to, block = source["warc-record-id"], content.encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {refers_to}').urn}>",
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Block-Digest": sha1(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
        "WARC-Source-Payload-Digest": digest,
    }
    fields |= {f"WARC-Source-Header-{name}": " ".join(value.split()) for name, value in headers.items()}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return {
        "record_type": kind, "record_id": fields["WARC-Record-ID"], "refers_to": refers_to,
        "target_uri": fields["WARC-Target-URI"], "date": fields["WARC-Date"], "content_type": content_type,
        "source_headers": list(headers.items()), "source_digest": digest, "block_digest": fields["WARC-Block-Digest"],
        "content": content, "record": f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n",
    }


def derive(record: bytes | None) -> list[dict]:
    """Derivatives of one response record; a record that cannot be read gives one row that says why."""
    head, gap, block = (record or b"").partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    source = _fields(lines)
    if not version.startswith(b"WARC/") or not gap:
        return [{"problem": "not a WARC record"}]
    if source.get("warc-type") != "response" or "warc-record-id" not in source:
        return [{"refers_to": source.get("warc-record-id"), "problem": "not a response with an id"}]
    length = source.get("content-length", "")
    if not length.isdecimal() or len(block) < int(length):
        return [{"refers_to": source["warc-record-id"], "problem": "cut off"}]
    message, _, body = block[: int(length)].partition(b"\r\n\r\n")
    status, *lines = message.split(b"\r\n")
    headers, digest = _fields(lines), source.get("warc-payload-digest") or sha1(body)
    told = [("source-status", status.decode("utf-8", "replace")), ("source-payload-digest", digest)]
    told += [(f"source-header-{name}", value) for name, value in headers.items()]
    described = "".join(f"{name}: {value}\r\n" for name, value in told)
    found = [_build("metadata", source, "application/warc-fields", described, headers, digest)]
    try:
        text = _body_text(headers, body)
    except (ValueError, OSError, EOFError, zlib.error):
        found[0]["problem"] = "payload cannot be decoded"
        return found
    if text is not None:
        found.append(_build("conversion", source, "text/plain; charset=utf-8", text, headers, digest))
    return found


def derivative_records(responses: DataFrame, record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Metadata and conversion records of each response in the binary column ``record``.

    Result columns are those of ``RECORD``, after the columns of ``responses``
    named in ``keep``. Record ids follow from the response's id, so a rerun
    writes the same records. ``record`` is the whole WARC record, ready to be
    appended to a file. Null, malformed and cut-off records, and other record
    types, give one row with ``problem`` and no record. A payload that is not
    text has no conversion; an empty one has an empty conversion. One in an
    encoding other than gzip or deflate has none either, and its metadata row
    says so in ``problem``.
    """

    def derived(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = {"source_headers": pa.map_(pa.string(), pa.string()), "record": pa.binary()}
        kind = pa.list_(pa.struct([(name, kinds.get(name, pa.string())) for name in names]))
        for records in batches:
            yield pa.array([derive(r.as_py()) for r in records], kind)

    rows = F.arrow_udf(derived, f"array<struct<{RECORD.replace(' ', ':').replace(',:', ',')}>>").asNondeterministic()
    kept = [responses[c] for c in keep or []]
    return responses.select(*kept, F.explode(rows(responses[record])).alias("_derived")).select(*kept, "_derived.*")
