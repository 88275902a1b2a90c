"""Build metadata and plain-text derivatives from WARC response records.

Each response produces a ``metadata`` record: a JSON document with all its WARC and HTTP headers,
digests, title and links. Text responses also produce a ``conversion`` record with the extracted
text. Both reference the response in ``WARC-Refers-To``, and the metadata record references the
conversion record in ``WARC-Concurrent-To``. Record IDs are derived from the response ID, so reruns
produce byte-identical output.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from palmares.llm.http_payloads import (
    UnreadablePayload,
    decode_text,
    decompress_payload,
    decode_chunked,
)
from palmares.llm.markup import decode_references, plain_text, tokenize
from palmares.llm.warc import (
    RECORD_END,
    Message,
    parse_content_length,
    digest_matches,
    compute_digest,
    serialize_record,
)

SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "warc_type": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "http_status": pa.int32(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "block_digest": pa.string(),
        "content_length": pa.int64(),
        "problems": pa.list_(pa.string()),
        "record": pa.binary(),
    }
)

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Maps each link tag to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    **dict.fromkeys(("a", "area", "base", "link"), "href"),
    **dict.fromkeys(
        ("audio", "embed", "iframe", "img", "script", "source", "video"), "src"
    ),
    "form": "action",
}
_STATUS_LINE = re.compile(r"HTTP/\S+\s+(\d{3})\b", re.ASCII)
_HTML_SIGNATURE = re.compile(rb"\s*<(?:!doctype html|html|head|body)", re.IGNORECASE)
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_BATCH_BYTES = 8 * 2**20


def build_derivatives(
    records: DataFrame,
    record_col: str = "record",
    created_at: datetime | None = None,
    max_inflated_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Return one ``SCHEMA`` row per derived record, in a single pass over the input.

    Derived records are dated ``created_at`` (treated as UTC if naive), which defaults to the
    response's date. Nulls and non-response records are skipped, and other columns are ignored.
    Duplicate responses produce duplicate derivatives with the same IDs. An empty page produces
    empty text.

    Bad records never fail the job. A record that is truncated, has no ID, fails digest validation
    or can't be decoded is converted on a best-effort basis, with the errors listed in ``problems``.
    Non-WARC input and payloads that would decompress to more than ``max_inflated_bytes`` are
    reported the same way, but produce only a metadata record.
    """
    date = None
    if created_at:
        created_at_utc = created_at.astimezone(UTC) if created_at.tzinfo else created_at
        date = created_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    derive = partial(_derive_batches, date=date, max_inflated_bytes=max_inflated_bytes)
    non_null_records = records.select(
        col(record_col).cast("binary").alias("record")
    ).dropna()
    return non_null_records.mapInArrow(derive, from_arrow_schema(SCHEMA))


@dataclass
class _Response:
    """A parsed response. Every field except ``text`` is serialized into the metadata record."""

    warc_headers: list[tuple[str, str]] = field(default_factory=list)
    http_status: int | None = None
    http_headers: list[tuple[str, str]] = field(default_factory=list)
    block_digest: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    media_type: str | None = None
    charset: str | None = None
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)
    text: str | None = None


def _derive_batches(
    batches: Iterable[pa.RecordBatch], date: str | None, max_inflated_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for data in batch["record"]:
            for row in _derive_records(data.as_py(), date, max_inflated_bytes):
                rows.append(row)
                buffered_bytes += len(row["record"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, SCHEMA)


def _derive_records(
    data: bytes, date: str | None, max_inflated_bytes: int
) -> Iterator[dict]:
    if data.startswith(b"WARC/"):
        record = Message.parse(data)
        warc_headers = record.by_name()
        if warc_headers.get("warc-type", "").lower() != "response":
            return
        response = _parse_response(record, warc_headers, max_inflated_bytes)
    else:
        warc_headers, response = {}, _Response(problems=["not_a_warc_record"])

    source_id, uri, capture_date = map(
        warc_headers.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    metadata = {name: value for name, value in vars(response).items() if name != "text"}
    blocks = {"metadata": json.dumps(metadata, ensure_ascii=False)}
    if response.text is not None:
        blocks["conversion"] = response.text
    id_seed = source_id or compute_digest(data)
    ids = {
        warc_type: f"<{uuid5(NAMESPACE_URL, f'{id_seed}#{warc_type}').urn}>"
        for warc_type in blocks
    }
    for warc_type, content in blocks.items():
        block = content.encode(errors="replace")
        digest = compute_digest(block)
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", date or capture_date or _UNKNOWN_DATE),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            (
                "WARC-Concurrent-To",
                ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Block-Digest", digest),
            ("Content-Type", _CONTENT_TYPES[warc_type]),
        ]
        yield {
            "record_id": ids[warc_type],
            "warc_type": warc_type,
            "refers_to": source_id,
            "target_uri": uri,
            "http_status": response.http_status,
            "source_block_digest": response.block_digest,
            "source_payload_digest": response.payload_digest,
            "block_digest": digest,
            "content_length": len(block),
            "problems": response.problems,
            "record": serialize_record(fields, block),
        }


def _parse_response(
    record: Message, warc_headers: dict[str, str], max_inflated_bytes: int
) -> _Response:
    """Parse a response, validating and retaining declared digests and computing missing ones."""
    length = parse_content_length(warc_headers)
    block = (
        record.rest.removesuffix(RECORD_END) if length is None else record.rest[:length]
    )
    http = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    http_headers = http.by_name()
    status = _STATUS_LINE.match(http.first_line)
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    payload = decode_chunked(http.rest) if is_chunked else http.rest
    block_digest = warc_headers.get("warc-block-digest")
    payload_digest = warc_headers.get("warc-payload-digest")
    problems = {
        "no_record_id": not warc_headers.get("warc-record-id"),
        "no_length": length is None,
        "truncated": len(block) < (length or 0) or "warc-truncated" in warc_headers,
        "not_http": not status,
        "block_digest_differs": digest_matches(block_digest, block) is False,
        # Crawlers disagree on whether this digest covers the chunked or the de-chunked body.
        "payload_digest_differs": digest_matches(payload_digest, payload) is False
        and not digest_matches(payload_digest, http.rest),
    }
    content_type = (http_headers if status else warc_headers).get("content-type", "")
    response = _Response(
        warc_headers=record.fields,
        http_status=status and int(status[1]),
        http_headers=http.fields,
        block_digest=block_digest or compute_digest(block),
        payload_digest=payload_digest or compute_digest(payload),
        payload_bytes=len(payload),
        media_type=content_type.partition(";")[0].strip().lower() or None,
        problems=[name for name, detected in problems.items() if detected],
    )
    try:
        payload = decompress_payload(
            payload,
            http_headers.get("content-encoding", "").lower(),
            max_inflated_bytes,
        )
    except UnreadablePayload as exc:
        response.problems.append(str(exc))
        return response

    media_type = response.media_type or (
        "text/html" if _HTML_SIGNATURE.match(payload) else ""
    )
    if media_type == "text/plain":
        response.text, response.charset = decode_text(payload, content_type)
    elif media_type in _HTML_TYPES:
        html, response.charset = decode_text(payload, content_type)
        _parse_html(html, response)
    return response


def _parse_html(html: str, response: _Response) -> None:
    """Populate ``response`` with the page's text, links, meta tags and title.

    All visible text is extracted, including navigation. Link URLs are not resolved or normalized.
    """
    tokens = list(tokenize(html))
    response.text = plain_text(tokens)
    for tag, next_token in zip(tokens, [*tokens[1:], None]):
        if isinstance(tag, str) or tag.closing:
            continue
        if tag.name in _LINK_ATTRIBUTES:
            if url := tag.parsed_attributes().get(_LINK_ATTRIBUTES[tag.name]):
                response.links.append({"tag": tag.name, "url": url})
                if tag.name == "a" and isinstance(next_token, str):
                    response.links[-1]["text"] = next_token.strip()
        elif tag.name == "meta":
            response.metas.append(tag.parsed_attributes())
        elif tag.name == "title" and response.title is None:
            response.title = " ".join(decode_references(tag.content).split())
