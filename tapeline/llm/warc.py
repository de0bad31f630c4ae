"""Read and write WARC 1.1 archives on the executors.

Each record is a separate gzip member, so it can be located by path, offset and length. Payloads are
deduplicated: each is stored once, and duplicate captures become revisit records. Archives can be on
any filesystem that PyArrow can access from the executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline.llm.texts import iter_chunk_slices
from tapeline.operators.lookup import LookupTable

ARCHIVE_BYTES = 32 * 2**20
READ_BUFFER_BYTES = 2**14
RECORDS_PER_BATCH = 500
COMPRESSION_LEVEL = 3
MANIFEST_DIR = "manifest"
EPOCH = datetime.fromtimestamp(0, UTC)
DEFAULT_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_RECORD_ID_PATTERN = re.compile(r"<urn:page:(-?\d+):")
INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
CAPTURE_SCHEMA = (
    "page_id long, url string, fetched_at timestamp, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, path string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime = EPOCH,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a directory with no archives.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    ID is written as the response and the rest as revisits. The record date is ``fetched_at``,
    falling back to ``crawled_at``. Returns the manifest, which is stored with the archives and
    lists only those written by successful tasks.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Long pages
    are not truncated. Rows tied for the lowest ID are all responses, and null IDs sort last. Empty
    input produces no archives. Other columns are ignored.
    """
    fetched_at = (
        col("fetched_at") if ("fetched_at", "timestamp") in pages.dtypes else lit(None)
    )
    payload = coalesce(col("html"), lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(make_valid_utf8("url"), lit(DEFAULT_URL)).alias("url"),
        coalesce(fetched_at, lit(crawled_at)).alias("fetched_at"),
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    first_capture = F.min(
        when(isnotnull("page_id"), struct("page_id", "url", "fetched_at"))
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(first_capture.alias("original"), count("*").alias("captures"))
        .where(col("captures") > 1)
    )
    is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
    records = LookupTable(originals.drop("captures"), ["sha1"]).join(
        captures, "page_id", "left"
    )
    records = records.withColumn("original", when(is_revisit, col("original")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["payload"], archive_bytes):
                members = [
                    _build_gzip_member(page) for page in batch[chunk_slice].to_pylist()
                ]
                path, size = _publish(archive_dir, b"".join(members))
                yield pa.record_batch(
                    [[path], [size], [len(members)]], ["path", "size", "records"]
                )

    records.mapInArrow(
        write_partition, "path string, size long, records long"
    ).write.parquet(f"{archive_dir}/{MANIFEST_DIR}")
    return read_manifest(pages.sparkSession, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``path``, ``size`` and number of ``records`` of each archive in ``archive_dir``."""
    return spark.read.parquet(f"{archive_dir}/{MANIFEST_DIR}")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read responses and revisits, with their locations, from the gzipped archives at ``path``.

    A revisit has a payload digest, but no payload size or ``payload``. Other record types are
    skipped. A truncated archive or a digest mismatch raises an error.
    """
    schema = StructType.fromDDL(CAPTURE_SCHEMA + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            captures = _iter_captures(path)
            while records := list(islice(captures, RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.select("path")
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` from the response with the same digest."""
    payload_sizes = (
        captures.groupBy("payload_digest")
        .agg(F.max("payload_bytes").alias("stored_bytes"), count("*").alias("captures"))
        .where(col("captures") > 1)
    )
    joined = LookupTable(payload_sizes.drop("captures"), ["payload_digest"]).join(
        captures, "offset", "left"
    )
    filled = joined.withColumn(
        "payload_bytes", coalesce("payload_bytes", "stored_bytes")
    )
    return filled.select(*captures.columns)


def _get_capture_identity(page: dict) -> tuple[str, str, str]:
    """Return the record ID, URI and date of a capture."""
    uri = INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])
    date = page["fetched_at"].astimezone(UTC).replace(tzinfo=None).isoformat() + "Z"
    page_id = "" if page["page_id"] is None else page["page_id"]
    return f"<urn:page:{page_id}:{zlib.crc32(f'{uri} {date}'.encode()):08x}>", uri, date


def _build_gzip_member(page: dict) -> bytes:
    record_id, uri, date = _get_capture_identity(page)
    payload = page["payload"]
    original = page["original"]
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(page['sha1']))}",
    }
    if original:
        refers_to_keys = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            **dict(zip(refers_to_keys, _get_capture_identity(original))),
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", warc_headers) + block + BLANK_LINE,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _publish(archive_dir: str, archive: bytes) -> tuple[str, int]:
    """Write an archive under a unique name so that task attempts never collide."""
    fs, fs_path = FileSystem.from_uri(archive_dir)
    filename = f"{uuid.uuid4().hex}.warc.gz"
    fs.create_dir(fs_path)
    with fs.open_output_stream(f"{fs_path}/{filename}", compression=None) as file:
        file.write(archive)
    return f"{archive_dir}/{filename}", len(archive)


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Stream the offset, compressed length and content of each gzip member, one at a time."""
    fs, fs_path = FileSystem.from_uri(path)
    with fs.open_input_stream(fs_path, compression=None, buffer_size=2**20) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(READ_BUFFER_BYTES):
            decompressor, parts, length = zlib.decompressobj(zlib.MAX_WBITS | 16), [], 0
            while not decompressor.eof:
                if not (pending := pending or file.read(READ_BUFFER_BYTES)):
                    raise ValueError(f"{path} ends inside the record at {offset}")
                parts.append(decompressor.decompress(pending))
                length += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
            yield offset, length, b"".join(parts)
            offset += length


def _iter_captures(path: str) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(path):
        raw_headers, _, body = record.partition(BLANK_LINE)
        lines = (
            line.partition(":")
            for line in raw_headers.decode(errors="replace").split("\r\n")
        )
        headers = {name.lower(): value.strip(" \t") for name, _, value in lines}
        if headers.get("warc-type") not in ("response", "revisit"):
            continue
        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        payload = None
        if headers["warc-type"] == "response":
            payload = body[: int(headers["content-length"])].partition(BLANK_LINE)[2]
            expected_digest = digest
            digest = _base32(hashlib.sha1(payload).digest())
            if algorithm == "sha1" and expected_digest != digest:
                raise ValueError(f"the record at {offset} of {path} fails its digest")
        yield {
            "page_id": _parse_page_id(headers["warc-record-id"]),
            "url": headers["warc-target-uri"],
            "fetched_at": datetime.fromisoformat(headers["warc-date"]),
            "record_type": headers["warc-type"],
            "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
            "payload_digest": digest,
            "payload_bytes": None if payload is None else len(payload),
            "path": path,
            "offset": offset,
            "length": length,
            "payload": payload,
        }


def _parse_page_id(record_id: str) -> int | None:
    match = PAGE_RECORD_ID_PATTERN.match(record_id)
    return int(match[1]) if match else None
