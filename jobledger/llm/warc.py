"""Write WARC 1.1 archives with revisit records, and read archives in parallel byte ranges.

Each record is a separate gzip member. A read task scans its range for the gzip magic bytes,
validates a candidate by decompressing it and parsing its WARC header, and reads every record that
starts in the range, even if it ends beyond it. Files are therefore splittable without an index.

Tasks open files with PyArrow, so archives must be on storage that both PyArrow and Spark can
access: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobledger.llm.arrays import chunk_batches
from jobledger.llm.frames import StepMaterializer, deduplicate_by_id
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.sources.files import Folder

# WARC extension field that stores the page id, lowercased as it appears in `headers`.
PAGE_ID_FIELD = "warc-page-id"

RECORD_SCHEMA = """file string, offset long, record_type string, record_id string, target_uri string,
             refers_to string, headers map<string, string>, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"

# Deflate copies at most this many bytes verbatim before it must write a block header.
_MAX_STORED_BLOCK_BYTES = 65_535

_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
_BATCH_BYTES = 1 << 22
_BATCH_RECORDS = 4096


class CorruptArchiveError(ValueError):
    """Raised when an archive contains anything but complete, separately gzipped WARC records."""


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    uri = quote(uri, safe=string.punctuation)
    return FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
) -> int:
    """Write one record per page (`page_id`, `url`, `html`) to a new directory; return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest id is written
    as a response and the others as revisit records with no payload. A null `html` is an empty
    payload, a missing `url` becomes `urn:page:<id>`, and spaces, control and non-ASCII characters
    in a URL are percent-encoded. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.

    Each task writes a hidden temporary file and renames it on completion, so a retry replaces the
    whole file. A `_SUCCESS` marker is written once the directory is complete.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = target.uri()
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in chunk_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as sink:
            for count, row in enumerate(chain([first_row], rows), start=1):
                compressor = zlib.compressobj(wbits=_GZIP_WBITS)
                sink.write(
                    compressor.compress(_format_record(date, **row))
                    + compressor.flush()
                )
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz")
        yield pa.record_batch({"records": [count]})

    payloads = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    with StepMaterializer(pages.sparkSession) as materializer:
        candidates = payloads.where(f"length(payload) >= {min_revisit_bytes}")
        digests = materializer.keep(
            candidates.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
        )
        digests = lookup(
            digests,
            aggregate_by(digests, ["digest"], original="min(page_id)"),
            ["digest"],
        )
        revisits = materializer.keep_for_join(
            digests.where("page_id <> original").drop("digest")
        )
        counts = payloads.join(revisits, "page_id", "left").mapInArrow(
            write_partition, "records long"
        )
        total = materializer.write(counts, total="coalesce(sum(records), 0)").metrics[
            "total"
        ]
    target.create_text("_SUCCESS", "")
    return total


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _format_record(
    date: str, page_id: int, url: str | None, payload: bytes, original: int | None
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
        }
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def read_warc(spark: SparkSession, path: str, range_bytes: int = 16 << 20) -> DataFrame:
    """Read every record of the `*.warc.gz` files at `path`, in splits of `range_bytes`.

    The output follows `RECORD_SCHEMA`. `headers` holds all WARC fields under lowercase names,
    keeping the last value of a repeated field. `payload` is the raw body for HTTP messages and the
    whole block otherwise. The result does not depend on `range_bytes`. Empty files and directories
    yield no records. Truncated or corrupt files raise `CorruptArchiveError` instead of silently
    dropping records.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, file_path = _resolve_filesystem(split["file"])
            with fs.open_input_file(file_path) as handle:
                reader = ArchiveReader(handle, split["file"])
                for record in reader.records(
                    split["start"], split["start"] + range_bytes
                ):
                    rows.append(_record_to_row(split["file"], record))
                    buffered_bytes += len(record.block)
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").where(
        "length > 0"
    )
    splits = files.selectExpr(
        "_metadata.file_path AS file",
        f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start",
    )
    n_partitions = min(
        splits.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return splits.repartition(max(n_partitions, 1)).mapInArrow(read_splits, schema)


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the pages written by `write_warc`, resolving each revisit to its response record.

    Returns `page_id`, `payload_bytes` and `payload_digest` (hex SHA-256) of the payload as read
    back, `record_type`, and `refers_to`, which for a revisit is the page id of its response.
    """
    metadata = StepMaterializer(records.sparkSession).keep(
        records.selectExpr(
            f"bigint(headers['{PAGE_ID_FIELD}']) AS page_id",
            "record_type",
            "coalesce(refers_to, record_id) AS response",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
    )
    responses = metadata.where("record_type = 'response'").selectExpr(
        "response", "page_id AS original", "payload_bytes", "payload_digest"
    )
    pages = lookup(
        metadata.select("page_id", "record_type", "response"), responses, ["response"]
    )
    return with_columns(
        pages, refers_to="if(record_type = 'revisit', original, NULL)"
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


class WarcRecord(NamedTuple):
    """A decoded record and the byte range of its gzip member in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def _record_to_row(file: str, record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    return {
        "file": file,
        "offset": record.start,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": record.block.partition(_BLANK_LINE)[2] if is_http else record.block,
    }


class ArchiveReader:
    """Buffered reader for one archive file. Holds about 1 MiB plus one record in memory."""

    def __init__(self, handle: pa.NativeFile, name: str):
        self._handle = handle
        self._name = name
        self._size = handle.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the given byte range."""
        end = min(end, self._size)
        position = self._first_record(start, end) if start else 0
        if position >= end:
            return
        while position < end and (record := self._decode(position)):
            yield record
            position = record.end
        # If the next split's task rejected this boundary, it would silently skip records.
        if not self._is_boundary(position):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or soon after byte {position}"
            )

    def _read(self, position: int) -> bytes:
        """Read `_FEED_BYTES` bytes from `position`, or fewer at the end of the file."""
        offset = position - self._buffer_start
        n_bytes = min(_FEED_BYTES, self._size - position)
        if offset < 0 or offset + n_bytes > len(self._buffer):
            self._buffer = self._handle.read_at(
                min(_READ_BYTES, self._size - position), position
            )
            self._buffer_start, offset = position, 0
        return self._buffer[offset : offset + n_bytes]

    def _first_record(self, position: int, end: int) -> int:
        while position < end:
            magic_offset = self._read(position).find(_GZIP_MAGIC)
            if magic_offset < 0:
                position += _FEED_BYTES - len(_GZIP_MAGIC) + 1
            elif position + magic_offset >= end or self._is_boundary(
                position + magic_offset
            ):
                return position + magic_offset
            else:
                position += magic_offset + 1
        return position

    def _is_boundary(self, start: int) -> bool:
        """Check that valid records run from `start` to EOF or for more than one stored block.

        A payload may itself be a compressed archive, which deflate then copies verbatim. Its
        nested records look valid, but cannot continue for longer than one stored block.
        """
        position = start
        while position < self._size and position - start <= _MAX_STORED_BLOCK_BYTES:
            if not (record := self._decode(position)):
                return False
            position = record.end
        return True

    def _decode(self, start: int) -> WarcRecord | None:
        """Decode the record at `start`. Return None for an invalid checksum, header or length."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            if position >= self._size or not b"WARC/".startswith(content[:5]):
                return None
            data = self._read(position)
            position += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
        raw_header, _, body = bytes(content).partition(_BLANK_LINE)
        unfolded = (
            raw_header.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        version, *lines = unfolded.split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not (
            version.startswith("WARC/")
            and "warc-type" in headers
            and length.isdecimal()
        ):
            return None
        if body[int(length) :] != _BLANK_LINE:
            return None
        return WarcRecord(
            start,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )
