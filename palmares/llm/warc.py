"""Parse, serialize, read and write web archive (WARC, ISO 28500) records on any Spark file system.

A DataFrame of records has one complete record per row in the binary column ``record``.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, endswith, lit, substr

RECORD_END = b"\r\n\r\n"

_RECORD_START = b"WARC/1."
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK = re.compile(r"[\r\n]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or HTTP message: a start line, header fields and the remaining bytes."""

    first_line: str
    fields: list[tuple[str, str]]
    rest: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        header, *rest = _BLANK_LINE.split(data, 1)
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        return cls(first_line.strip(), fields, b"".join(rest))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_content_length(fields: dict[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 19 else None


def serialize_record(fields: Sequence[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting empty fields and adding Content-Length."""
    lines = [
        f"{name}: {_LINE_BREAK.sub(' ', value)}\r\n" for name, value in fields if value
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + RECORD_END


def compute_digest(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(digest: str | None, data: bytes) -> bool | None:
    """Verify a base32 or hex ``algorithm:value`` digest. Return None if missing or unsupported."""
    algorithm, _, value = (digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == b32encode(actual).decode().lower().rstrip("=")


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each partition of ``records`` as one WARC file under a new ``path``.

    Spark's text writer passes bytes through unchanged, so the files are committed like any other
    output and survive executor loss. A compressed file is one gzip stream. Nulls are skipped.
    """
    terminator_length = endswith("record", lit(RECORD_END)).cast("int") * len(
        RECORD_END
    )
    body = substr("record", lit(1), F.length("record") - terminator_length)
    lines = records.filter("record IS NOT NULL").select(body.cast("string"))
    lines.write.text(path, compression, lineSep=RECORD_END.decode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into (``file``, ``record``) rows.

    Files are streamed rather than loaded into memory. Truncated records are returned as is. Spark
    splits large uncompressed files, so a record containing nested WARC records may be truncated at
    an input split boundary; gzipped files aren't split.
    """
    fragments = spark.read.text(path, lineSep=(RECORD_END + _RECORD_START).decode())
    file_path = col("_metadata.file_path").alias("file")
    with_metadata = fragments.select(
        file_path, "_metadata.file_block_start", col("value").cast("binary")
    )
    return with_metadata.mapInArrow(_reassemble_records, "file string, record binary")


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use Content-Length to reassemble records that were split on a delimiter in their content."""
    schema = pa.schema({"file": pa.string(), "record": pa.binary()})
    current_split, fragments, missing_bytes = (None, None), [], 0

    def finalize_record() -> list[dict]:
        data = b"".join(fragments)
        record_bytes = (
            data
            if missing_bytes > 0
            else data[: len(data) + missing_bytes] + RECORD_END
        )
        return [{"file": current_split[0], "record": record_bytes}] if fragments else []

    for batch in batches:
        records = []
        for *input_split, fragment in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if input_split == current_split and missing_bytes > 0:
                fragments.append(RECORD_END + _RECORD_START + fragment)
                missing_bytes -= len(fragments[-1])
                continue
            records += finalize_record()
            starts_file = input_split != current_split and input_split[1] == 0
            current_split, fragments = input_split, [
                fragment if starts_file else _RECORD_START + fragment
            ]
            record = Message.parse(fragments[0])
            length = parse_content_length(record.by_name())
            missing_bytes = 0 if length is None else length - len(record.rest)
        yield pa.RecordBatch.from_pylist(records, schema)
    yield pa.RecordBatch.from_pylist(finalize_record(), schema)
