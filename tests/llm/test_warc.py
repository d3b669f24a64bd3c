import gzip
import hashlib
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from jobledger.llm.warc import (
    ArchiveReader,
    CorruptArchiveError,
    build_page_index,
    read_warc,
    write_warc,
)
from tests.builders import records
from tests.llm.corpora import index_by_id, table

CAPTURE_TIME = datetime(2024, 6, 8, 12, tzinfo=timezone.utc)


def member(block, level=6):
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: a\r\n b\r\ncontent-length: %d"
        % len(block)
    )
    return gzip.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n", level)


def read_blocks_by_range(data, range_size):
    reader = ArchiveReader(pa.BufferReader(data), "test")
    ranges = (
        reader.records(start, start + range_size)
        for start in range(0, len(data), range_size)
    )
    return [record.block for range_records in ranges for record in range_records]


def make_pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


@pytest.mark.parametrize("size", [97, 1000, 8191, 70_000, 10**7])
def test_reads_each_record_exactly_once_with_nested_archives(size):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(50))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        member(b"inner"),
        nested_archive,
        gzip.compress(b"other"),
        b"last",
    ]
    blocks += [rng.randbytes(rng.randrange(9000)) for _ in range(20)] + [
        member(b"at the end")
    ]
    assert (
        read_blocks_by_range(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


def test_ranges_can_start_at_any_byte_offset():
    blocks = [b"a", b"b" * 40, b""]
    assert read_blocks_by_range(b"".join(map(member, blocks)), 1) == blocks


@pytest.mark.parametrize("size", [5000, 100_000, 10**7])
def test_corrupt_archive_raises_for_any_range_size(size):
    rng = random.Random(1)
    members = [member(rng.randbytes(4000)) for _ in range(60)]
    archive = b"".join(members)
    # Synthetic corrupt archives: truncated, overwritten, padded or compressed as a single gzip member.
    corrupt_archives = [
        archive[:-3],
        archive[:100_100] + b"?" * 9 + archive[100_109:],
        b"x" + archive,
    ]
    for data in [*corrupt_archives, gzip.compress(gzip.decompress(archive))]:
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(data, size)


def test_write_and_read_round_trip(spark, tmp_path):
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    htmls = ["é" * 50, "x" * 99, None, "", fake_headers, "😀 <p>" * 400_000] * 2 + [
        "é" * 50
    ] * 20
    urls = [
        None,
        "",
        "http://a.example/é x\r\nWARC-Type: y",
        "http://a.example/?q=%20",
    ] * 8
    output_dir = tmp_path / "crawl é"
    assert (
        write_warc(
            make_pages(spark, list(zip(range(32), urls, htmls))),
            str(output_dir),
            CAPTURE_TIME,
        )
        == 32
    )
    warc_df = read_warc(spark, str(output_dir), range_bytes=700)
    page_index = index_by_id(build_page_index(warc_df), "page_id")
    for page_id, html in enumerate(htmls):
        data = (html or "").encode()
        original_id = (
            htmls.index(html)
            if len(data) >= 100 and htmls.index(html) < page_id
            else None
        )
        record_type = "response" if original_id is None else "revisit"
        expected = [
            page_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            record_type,
            original_id,
        ]
        assert list(page_index[page_id].values()) == expected
    rows = {int(dict(row["headers"])["warc-page-id"]): row for row in records(warc_df)}
    assert [rows[page_id]["target_uri"] for page_id in (0, 2, 3)] == [
        "urn:page:0",
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20y",
        "http://a.example/?q=%20",
    ]
    assert rows[6]["payload"] == b"" and rows[6]["refers_to"] == rows[0]["record_id"]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2024-06-08T12:00:00Z\r\n") == 32
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, []), str(output_dir), CAPTURE_TIME)


def test_failed_task_attempt_leaves_no_partial_output(spark, tmp_path, configured):
    @F.udf("string")
    def flaky_url(page_id):
        if page_id == 90 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return f"http://a.example/{page_id}"

    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    configured({"spark.sql.execution.python.udf.maxRecordsPerBatch": "10"})
    pages_df = spark.range(0, 100, 1, 2).selectExpr(
        "id AS page_id", "string(id) AS html"
    )
    assert (
        write_warc(
            pages_df.withColumn("url", flaky_url("page_id")),
            str(tmp_path),
            CAPTURE_TIME,
        )
        == 100
    )
    payloads = [int(row["payload"]) for row in records(read_warc(spark, str(tmp_path)))]
    assert sorted(payloads) == list(range(100))
