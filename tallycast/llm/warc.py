"""Deduplicated WARC 1.1 archives: each payload is stored once and duplicates become revisit records.

Only headers are shuffled by payload digest to find the originals. Archives are ``.warc.gz`` files
with one gzip member per record. I/O uses Spark's built-in writer and reader, so any file system is
supported and failed tasks leave no partial output.
"""

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, takewhile
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallycast import filesystem
from tallycast.llm.arrays import chunk_by_size
from tallycast.llm.documents import sanitize_text
from tallycast.operators.lookup import Lookup, salted_join

# Below this size, a payload is smaller than the revisit headers that would replace it.
MIN_REVISITED_BYTES = 100
ARCHIVE_BYTES = 1024**3

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_CRLF = b"\r\n"
_CHUNK_BYTES = 1024**2
_HEADER_BYTES = 512


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisited_bytes: int = MIN_REVISITED_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Among rows with identical payloads of at least ``min_revisited_bytes``, the one with the lowest id is
    written as a response and the rest as revisits. Null ids sort last and ties go to the lowest URL. Rows
    that match on all three columns count as one capture, whose record is written once per row.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace and other characters
    that are invalid in a header are percent-encoded. Payloads are never truncated. Other columns are
    ignored, and empty input produces no records. Dates, record ids and digests are generated on write.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.nullif(sanitize_text("url"), F.lit("")), F.lit(NO_URL)).alias(
            "url"
        ),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("payload_digest", F.sha2("payload", 256))

    by_payload = captures.where(F.length("payload") >= min_revisited_bytes).groupBy(
        "payload_digest"
    )
    originals = by_payload.agg(
        _earliest_record("url").alias("original"), F.count("*").alias("n_captures")
    )
    originals_lookup = Lookup.of(
        originals.where(F.col("n_captures") > 1).drop("n_captures"), ["payload_digest"]
    )
    chunk_bytes = min(_CHUNK_BYTES, archive_bytes)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            gzip.compress(_serialize_record(row, date), 6, mtime=0) for row in rows
        )
        for chunk in chunk_by_size(members, len, chunk_bytes):
            yield pa.record_batch({"chunk": [_strip_trailing_zero(b"".join(chunk))]})

    chunks = originals_lookup.attach(captures).mapInArrow(
        compress_batches, "chunk binary"
    )
    writer = chunks.select(F.col("chunk").cast("string")).write
    writer.option("maxRecordsPerFile", archive_bytes // chunk_bytes).text(
        path, "none", lineSep="\0"
    )
    sc = pages.sparkSession.sparkContext
    for name in filesystem.list_names(sc, path):
        if name.endswith(".txt"):
            filesystem.rename(
                sc, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a directory of ``.warc.gz`` files, using ``RECORD_SCHEMA``.

    Each file is streamed by one task. A revisit has a null payload and size until it is resolved.
    Truncated records and SHA-256 digest mismatches raise an error.
    """
    schema = (
        RECORD_SCHEMA
        if with_payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        rows = (
            row for files, lines in columns for row in zip(files, lines, strict=True)
        )
        for _, file_rows in groupby(rows, key=lambda row: row[0]):
            records = _parse_records(line for _, line in file_rows)
            for chunk in chunk_by_size(records, _estimate_record_bytes, _CHUNK_BYTES):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    lines = spark.read.text(path, lineSep=_CRLF.decode(), pathGlobFilter="*.warc.gz")
    lines = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    )
    return lines.mapInArrow(parse_batches, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the earliest response with the same payload digest.

    The revisit inherits that response's ``payload_bytes`` and, if present, ``payload``. The added ``refers_to``
    column is the response's page id. It is null for responses, and all three are null for a revisit whose
    original is missing. ``records`` is scanned several times, so materialize it first.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.select(
        *(name for name in RECORD_SCHEMA.names if name in records.columns)
    )
    responses = records.where(~is_revisit)
    originals = responses.groupBy("payload_digest").agg(
        _earliest_record(*payload_cols).alias("original")
    )
    revisits = salted_join(records.where(is_revisit), originals, ["payload_digest"])
    inherited = {name: F.col("original")[name] for name in payload_cols} | {
        "refers_to": F.col("original.page_id")
    }
    return responses.unionByName(
        revisits.withColumns(inherited).drop("original"), allowMissingColumns=True
    )


def _earliest_record(*columns: str) -> Column:
    return F.min(F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", *columns))


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with its little-endian length. If the last byte is nonzero, an empty member is added first.
    """
    return (
        members if members.endswith(b"\0") else members + gzip.compress(b"", mtime=0)
    )[:-1]


def _serialize_record(capture: dict, date: str) -> bytes:
    payload = capture["payload"]
    digest = capture["payload_digest"]
    original = capture["original"]

    def make_record_id(page: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date} {digest} {page["page_id"]} {page["url"]}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": capture["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    if original and make_record_id(original) != headers["WARC-Record-ID"]:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    else:
        block += payload
    headers |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", headers) + block + 2 * _CRLF


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _CRLF.join(line.encode() for line in lines) + 2 * _CRLF


def _estimate_record_bytes(record: dict) -> int:
    return _HEADER_BYTES + (record["payload_bytes"] or 0)


def _parse_records(lines: Iterable[bytes]) -> Iterator[dict]:
    """Parse response and revisit records from the CRLF-delimited lines of one archive."""
    lines = iter(lines)
    for version in filter(None, lines):
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, not {version[:40]!r}."
            )
        fields = (
            line.decode(errors="replace").partition(":")
            for line in takewhile(bool, lines)
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        block = _read_block(lines, headers)
        if headers.get("warc-type") in ("response", "revisit"):
            yield _describe(headers, block)


def _read_block(lines: Iterator[bytes], headers: dict[str, str]) -> bytes:
    block_lines = []
    remaining_bytes = int(headers.get("content-length", -1)) + len(_CRLF)
    while remaining_bytes > 0 and (line := next(lines, None)) is not None:
        block_lines.append(line)
        remaining_bytes -= len(line) + len(_CRLF)
    if remaining_bytes:
        raise ValueError(
            f"Record {headers.get('warc-record-id')} does not have its stated length."
        )
    return _CRLF.join(block_lines)


def _describe(headers: dict[str, str], block: bytes) -> dict:
    payload = None
    digest = headers.get("warc-payload-digest")
    if headers["warc-type"] == "response":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(2 * _CRLF)[2] if is_http else block
        actual_digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        digest = digest or actual_digest
        if (
            digest.startswith("sha256:")
            and len(digest) == len(actual_digest)
            and digest.lower() != actual_digest
        ):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} does not match its digest."
            )
    page_id = headers.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest and digest.removeprefix("sha256:"),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
