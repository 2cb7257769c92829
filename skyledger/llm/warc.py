"""Build, parse, read and write WARC 1.1 records.

The binary ``record`` column holds a record's exact bytes, excluding the two CRLFs that follow it in
a file. Its ``head`` is the WARC header plus the HTTP header if the block is an HTTP message. The
remaining bytes are its ``payload``.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from skyledger.operators.skew import salted_join
from skyledger.sources.scratch import materialize

_LINE_END = "\r\n"
_HEADER_END = 2 * _LINE_END
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20


def capture_pages(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one ``record`` per ``page_id, url, html`` row, with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response, and the others become revisit records that refer to it and have no
    payload. A page with a null id is always a response.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce duplicate records. Long
    pages are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    pages = pages.select(
        "page_id",
        _target_uri(col("url")).alias("uri"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    is_large = length("payload") >= min_revisit_bytes
    originals = materialize(
        pages.filter(is_large & col("page_id").isNotNull())
        .groupBy(col("digest").alias("shared"))
        .agg(
            F.max(struct("page_id", "uri")).alias("original"), count("*").alias("count")
        )
        .filter("count > 1")
    )
    pages = pages.withColumn("shared", when(is_large, col("digest")))
    pages = salted_join(
        pages, originals, ["shared"], "page_id", "left", sizes=originals
    )

    is_revisit = coalesce(expr("page_id < original.page_id"), lit(False))
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original.page_id", "original.uri"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": date,
    }
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id", "uri"),
            "WARC-Date": date,
            "WARC-Target-URI": col("uri"),
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header) + length(body),
        },
    )
    return pages.select(concat(warc_header, http_header, body).alias("record"))


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into ``head`` and ``payload``. The split is lossless for any bytes."""
    text = col("record").cast("string")
    is_http = lower(
        field(substring_index(text, _HEADER_END, 1), "Content-Type")
    ).startswith("application/http")
    num_headers = when(is_http, 2).otherwise(1)
    size = octet_length(
        call_function("substring_index", text, lit(_HEADER_END), num_headers)
    )
    return records.select("record", (size + len(_HEADER_END)).alias("size")).selectExpr(
        "substring(record, 1, size) AS head", "substring(record, size + 1) AS payload"
    )


def field(header: Column, name: str) -> Column:
    """Extract the first ``name`` field's value (case-insensitive), or null if missing or empty."""
    value = regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return nullif(trim(value), lit(""))


def index_records(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per record.

    The size and hex SHA-1 digest are computed from the payload itself. A revisit takes its size,
    digest and ``refers_to`` page id from the referenced response; all three are null if that
    response is missing.
    """
    header = substring_index(col("head").cast("string"), _HEADER_END, 1)
    page_id = field(header, "WARC-Page-ID").try_cast("long")
    parsed = materialize(
        split_records(records).select(
            field(header, "WARC-Type").alias("record_type"),
            field(header, "WARC-Record-ID").alias("record_id"),
            field(header, "WARC-Refers-To").alias("original_id"),
            field(header, "WARC-Target-URI").alias("url"),
            struct(
                page_id.alias("page_id"),
                length("payload").cast("long").alias("bytes"),
                sha1("payload").alias("digest"),
            ).alias("own"),
        )
    )
    responses = materialize(
        parsed.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("original_id"))
        .agg(F.max("own").alias("original"))
    )
    return (
        salted_join(parsed, responses, ["original_id"], "record_id", "left")
        .withColumn("content", expr("if(record_type = 'revisit', original, own)"))
        .selectExpr(
            *(
                "own.page_id",
                "content.bytes AS payload_bytes",
                "content.digest AS payload_digest",
            ),
            *("record_type", "original.page_id AS refers_to", "url"),
        )
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write gzipped WARC files to a new directory.

    Writes use Spark's commit protocol, so task retries leave no orphaned files.
    """
    records.filter("record IS NOT NULL").select(
        col("record").cast("string")
    ).write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="gzip", lineSep=_HEADER_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files (uncompressed, or gzipped per file or per record) into ``record`` rows.

    Files named ``*.gz`` are streamed, so memory use scales with the largest record rather than the
    file size. Other files are loaded fully into memory and must be under 2 GB. An empty file yields
    no records, and a truncated or malformed file fails the job.
    """
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    file_path = col("_metadata.file_path").alias("path")
    # Gzip is not splittable, so a single task receives all of a file's chunks in order.
    chunks = spark.read.text(path, lineSep=_HEADER_END).filter(is_gzipped)
    chunks = chunks.select(file_path, col("value").cast("binary").alias("content"))
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzipped)
        .select(file_path, "content")
    )
    return chunks.union(whole_files).mapInArrow(_parse_files, "record binary")


class _ChunkReader(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on blank lines."""

    def __init__(self, chunks: Iterator[pa.Buffer]):
        parts = (part for chunk in chunks for part in (_HEADER_END.encode(), chunk))
        self._parts = filter(len, islice(parts, 1, None))
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._parts, b"")).cast("B")
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    pending, pending_bytes = [], 0
    for path, chunks in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(
            _ChunkReader(content.as_buffer() for _, content in chunks)
        )
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        for record in _iter_records(stream, path):
            pending.append(record)
            if (pending_bytes := pending_bytes + len(record)) >= _BATCH_BYTES:
                yield pa.record_batch({"record": pending})
                pending, pending_bytes = [], 0
    yield pa.record_batch({"record": pa.array(pending, pa.binary())})


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while version := stream.readline():
        if version.isspace():
            continue
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        sizes = [
            line[15:].strip()
            for line in lines
            if line[:15].lower() == b"content-length:"
        ]
        if not (version.startswith(b"WARC/") and sizes and sizes[0].isdigit()):
            raise ValueError(f"{path} holds something that is not a WARC record.")
        block = stream.read(int(sizes[0]))
        if not lines[-1] or len(block) < int(sizes[0]):
            raise ValueError(f"{path} ends inside a record.")
        yield b"".join([*lines, block])


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def _record_id(page_id_col: str, uri_col: str) -> Column:
    """Derive a deterministic UUID from the capture, stable across reruns and task retries."""
    hex_digest = sha2(concat_ws(" ", page_id_col, uri_col, "digest"), 256)
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _target_uri(url: Column) -> Column:
    unsafe_chars = r"[\x00-\x20\x7F]"

    def percent_encode(char: Column) -> Column:
        return when(char.rlike(unsafe_chars), concat(lit("%"), F.hex(char))).otherwise(
            char
        )

    encoded = array_join(transform(split(url, ""), percent_encode), "")
    safe_url = when(url.rlike(unsafe_chars), encoded).otherwise(url)
    return when(url != "", safe_url).otherwise("about:blank")
