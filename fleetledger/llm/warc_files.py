"""Write web pages to WARC 1.1 archives and read WARC records on any Hadoop file system."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.filesystem import HadoopFolder
from fleetledger.llm.batches import flatten_to_bytes
from fleetledger.llm.frames import left_join_as_struct, or_empty, releasing_shuffles
from fleetledger.scratch import materialize

RECORD_SCHEMA = """
    record_id string, record_type string, date string, target_uri string, concurrent_to array<string>,
    refers_to string, http_head string, fields string, payload binary, payload_bytes long, payload_digest string,
    archive string, position long
"""

_COMPRESSED_SCHEMA = "segment long, members binary"
_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")
_CRLF = "\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 * 2**20

# Header prefix of a gzip member with no file name or timestamp. This sequence never occurs in valid UTF-8.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    pages_per_file: int = 10_000,
    bytes_per_file: int = 2**28,
) -> None:
    """Write a request, a response and a metadata record for each row of ``pages`` (page_id, url, html).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id``
    (including ties) is written as a response, and the others as revisit records without a payload.
    ``output_dir`` must not exist yet. Each record is a separate gzip member. A task rolls over to a new file, in
    the next ``segment=N`` partition, before exceeding ``pages_per_file`` or ``bytes_per_file``; an oversized
    page gets its own file. Files keep Spark's default names until :func:`add_archive_extensions` is called.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and a null id sorts lowest.
    Duplicate rows produce duplicate records with the same ids. Other columns are ignored.
    """
    captures = (
        pages.select(
            "page_id",
            _sanitize_uri("url").alias("uri"),
            or_empty("html").alias("payload"),
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "uri", "digest"))))
    )
    duplicates = (
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct("page_id", "uri", "capture")).alias("original"),
        )
        .where("copies > 1 AND original.page_id IS NOT NULL")
    )
    with releasing_shuffles(pages.sparkSession):
        joined = left_join_as_struct(
            captures,
            F.col("digest"),
            materialize(duplicates.select("digest", "original.*")),
            "original",
        )
        request, response, metadata = _build_capture_records(
            captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        compress = partial(
            _compress_captures, max_pages=pages_per_file, max_bytes=bytes_per_file
        )
        compressed = joined.select(
            F.array(request, response, metadata).alias("records")
        ).mapInArrow(compress, _COMPRESSED_SCHEMA)
        # Spark's text writer passes bytes through unchanged and commits each file once, even if tasks are retried.
        writer = compressed.withColumn(
            "members", F.col("members").cast("string")
        ).write.partitionBy("segment")
        writer.text(output_dir, compression="none", lineSep="\0")


def add_archive_extensions(spark: SparkSession, archive_dir: str) -> None:
    """Rename the output of :func:`write_archives` to ``.warc.gz``, for tools that rely on the file extension.

    This costs one rename per file, and Spark cannot split files with that extension.
    """
    HadoopFolder(spark, archive_dir).change_suffix(
        ".txt", ".warc.gz", within="segment=*"
    )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the archives under ``path`` into one :data:`RECORD_SCHEMA` row per record.

    Unrenamed output of :func:`write_archives` is split at gzip member boundaries, so it can be any size.
    A ``.warc`` or ``.warc.gz`` file is loaded whole by one task. ``position`` orders a file's records, with gaps.
    Parsing follows the declared content lengths, so payloads that look like records are safe. ``payload_bytes``
    and ``payload_digest`` (hex SHA-1) are computed from the stored bytes, even if ``payloads`` is false.
    A corrupt or truncated file fails the job with an error that includes its path.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_path, start), buffers in groupby(
            _iter_split_buffers(batches), itemgetter(0)
        ):
            records = (
                record
                for _, content in buffers
                for record in _parse_archive(file_path, content, payloads)
            )
            indexed = (
                {**record, "archive": file_path, "position": pos}
                for pos, record in enumerate(records, start)
            )
            yield from (
                pa.RecordBatch.from_pylist(rows, arrow_schema)
                for rows in _batch_records(indexed)
            )

    split_cols = [f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS]
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    reader = spark.read.schema("rest string").options(
        encoding="ISO-8859-1", lineSep=_GZIP_MEMBER_HEADER.decode("latin-1")
    )
    member_bodies = reader.text(
        path, pathGlobFilter="part-*.txt", recursiveFileLookup=True
    ).where("rest != ''")
    members = member_bodies.select(
        *split_cols, F.concat(F.lit(_GZIP_MEMBER_HEADER), F.col("rest").cast("binary"))
    )
    return (
        files.select(*split_cols, "content")
        .union(members)
        .mapInArrow(parse_batches, RECORD_SCHEMA)
    )


def extract_header_field(fields: Column, name: str) -> Column:
    """Extract the value of the ``name: value`` line from a metadata record or HTTP headers, or null if absent."""
    return F.nullif(
        F.regexp_extract(fields, rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1), F.lit("")
    )


def _sanitize_uri(url_col: str) -> Column:
    """Percent-encode whitespace that would break a header. Null or empty URLs become ``about:blank``."""
    uri = F.coalesce(F.nullif(F.col(url_col), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _record_id(capture_col: str, record_type: str) -> Column:
    """Build a name-based UUID, so retried tasks write the same ids and a revisit can derive its original's id."""
    hex_digest = F.md5(F.concat(F.col(capture_col), F.lit(record_type)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header_lines(fields: Mapping[str, Column | str]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit(_CRLF))
        for name, value in fields.items()
    )
    return F.concat(*map(or_empty, lines))


def _format_message(
    start_line: Column | str,
    fields: Mapping[str, Column | str],
    body: Column | str = "",
) -> Column:
    return F.concat(
        F.lit(start_line),
        F.lit(_CRLF),
        _format_header_lines(fields),
        F.lit(_CRLF),
        F.lit(body),
    )


def _build_capture_records(date: str) -> tuple[Column, Column, Column]:
    """Build a capture's request, response (or revisit) and metadata records, linked by the response's id."""
    is_revisit = F.isnotnull("original") & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    concurrent_fields = {"WARC-Concurrent-To": _record_id("capture", "response")}

    def build_record(
        record_type: str,
        content_type: str,
        block: Column,
        extra_fields: Mapping[str, Column | str],
    ) -> Column:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("capture", record_type),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("uri"),
            **extra_fields,
            "Content-Type": content_type,
            "Content-Length": F.octet_length(block),
        }
        return F.concat(
            _format_message("WARC/1.1", header, block), F.lit(2 * _CRLF)
        ).cast("binary")

    revisit_fields = {
        "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("original.capture", "response"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.lit(date),
    }
    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
    }
    host = F.regexp_extract("uri", "^[^/]*//([^/?#]*)", 1)
    http_request = _format_message(
        F.concat(F.lit("GET "), "uri", F.lit(" HTTP/1.1")), {"Host": host}
    )
    entity_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    http_response = _format_message(
        "HTTP/1.1 200 OK",
        entity_headers,
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    return (
        build_record(
            "request",
            "application/http; msgtype=request",
            http_request,
            concurrent_fields,
        ),
        build_record(
            "response",
            "application/http; msgtype=response",
            http_response,
            response_fields,
        ),
        build_record(
            "metadata",
            "application/warc-fields",
            _format_header_lines({"page-id": F.col("page_id")}),
            concurrent_fields,
        ),
    )


def _compress_captures(
    batches: Iterator[pa.RecordBatch], max_pages: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Gzip each capture's records and assign the capture to a ``segment``.

    The trailing zero byte is dropped because the writer adds it back as the line separator. A gzip member ends
    with the high byte of its uncompressed size, which is zero below 16 MiB. The final (metadata) record is far smaller.
    """
    segment = page_count = segment_bytes = 0
    for batch in batches:
        rows = []
        for records in batch["records"]:
            members = b"".join(
                gzip.compress(record, compresslevel=1, mtime=0)
                for record in records.as_py()
            )
            if page_count == max_pages or (
                page_count and segment_bytes + len(members) > max_bytes
            ):
                segment = segment + 1
                page_count = 0
                segment_bytes = 0
            page_count = page_count + 1
            segment_bytes = segment_bytes + len(members)
            rows.append({"segment": segment, "members": members[:-1]})
        yield pa.RecordBatch.from_pylist(rows)


def _iter_split_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.Buffer]]:
    """Yield each batch's ``content`` per file split. Members are contiguous in memory and decompress as one stream."""
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["content"])
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _FILE_SPLIT_COLUMNS)
        )
        for start, end in pairwise([0, *run_ends]):
            yield [
                batch[name][start].as_py() for name in _FILE_SPLIT_COLUMNS
            ], pa.py_buffer(data[offsets[start] : offsets[end]])


def _parse_archive(
    file_path: str, content: pa.Buffer, payloads: bool
) -> Iterator[dict]:
    is_gzipped = content[:2].to_pybytes() == b"\x1f\x8b"
    stream = io.BufferedReader(
        pa.input_stream(content, compression="gzip" if is_gzipped else None), 2**16
    )
    try:
        yield from (
            _record_to_row(header, block, payloads)
            for header, block in _split_records(stream)
        )
    except (OSError, ValueError, KeyError) as error:
        raise ValueError(f"{file_path} is no readable WARC file: {error!r}") from error


def _split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header and block. Field names are lowercased; repeated and folded values are space-joined."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        header, field = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] not in " \t":
                field, _, line = line.partition(":")
                field = field.lower()
            header[field] = f"{header.get(field, '')} {line.strip()}".strip()
        length = int(header["content-length"])
        if len(block := stream.read(length)) != length:
            raise ValueError("a record is cut off")
        yield header, block


def _record_to_row(header: dict[str, str], block: bytes, payloads: bool) -> dict:
    content_type = header.get("content-type", "").lower()
    http_head = None
    if content_type.startswith("application/http"):
        http_head, block = [*_HTTP_HEADER_END.split(block, 1), b""][:2]
    return {
        "record_id": header["warc-record-id"],
        "record_type": header["warc-type"].lower(),
        "date": header.get("warc-date"),
        "target_uri": header.get("warc-target-uri"),
        "concurrent_to": header.get("warc-concurrent-to", "").split(),
        "refers_to": header.get("warc-refers-to"),
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "fields": (
            block.decode(errors="replace")
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "payload": block if payloads else None,
        "payload_bytes": len(block),
        "payload_digest": hashlib.sha1(block).hexdigest(),
    }


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += record["payload_bytes"] + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    yield rows
